"""Data mining on the snapshot history: user similarity, role mining, change prediction and outlier detection."""
