"""Generate change plans: ordered T-SQL statements for administrators' requests. Plans are never executed here."""
