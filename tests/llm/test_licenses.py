"""Tests for license scanning on synthetic repositories. Owners, files and custom license terms are fictional."""

import math
import random
import re
import textwrap
from collections import Counter
from itertools import pairwise
from pathlib import PurePosixPath

import pytest

from grantbook.llm.licenses.matching import TemplateIndex
from grantbook.llm.licenses.notices import QUALIFIERS
from grantbook.llm.licenses.scanning import UNRECOGNISED, is_permitted, scan_licenses
from grantbook.llm.licenses.templates import (
    PROPRIETARY,
    build_default_templates,
    load_template_texts,
)
from grantbook.llm.queries import read_documents
from tests.checks import rows
from tests.llm.corpora import generate_text


def wrap_text(text, width=72):
    return textwrap.fill(" ".join(text.split()), width)


SHORT_LICENSE_TEXTS = {
    name: wrap_text(text)
    for name, text in reversed(load_template_texts())
    if len(text) < 2_000
}
LONG_LICENSE_TEXTS = {
    name: wrap_text(text, 55)
    for name, text in reversed(load_template_texts())
    if len(text) > 5_000
}
COPYRIGHT_NOTICE = "Copyright (c) 2021-2024 Example Widgets Ltd. All rights reserved.\n"
CODE = "\ndef main():\n    return 1\n"
MIT, BSD = (
    " ".join(SHORT_LICENSE_TEXTS[name].split()) for name in ("MIT", "BSD-3-Clause")
)

# (file content, expected license) for source files in an MIT-licensed repository.
MARKED_FILES = [
    ("// SPDX-License-Identifier: BUSL-1.1", UNRECOGNISED),
    ("/* SPDX-License-Identifier: MIT-0 */", UNRECOGNISED),
    ("# SPDX-License-Identifier: Apache-2.0 WITH Commons-Clause", UNRECOGNISED),
    ("<!-- SPDX-License-Identifier: LGPL-2.1-or-later -->", "LGPL-2.1"),
    ("// SPDX-License-Identifier: MIT OR Apache-2.0", "Apache-2.0 OR MIT"),
    (
        "/* SPDX-License-Identifier: (GPL-2.0-or-later OR BSD-2-Clause) */",
        "BSD-2-Clause OR GPL-2.0",
    ),
    ("# SPDX-License-Identifier: (MIT AND GPL-3.0-only)", "GPL-3.0 AND MIT"),
    (
        "<!-- SPDX-License-Identifier: ISC AND (MIT OR Apache-2.0) -->",
        "(Apache-2.0 OR MIT) AND ISC",
    ),
    (
        f"# {COPYRIGHT_NOTICE}# SPDX-License-Identifier: MIT OR ISC{CODE}# GPLv2",
        "GPL-2.0 AND (ISC OR MIT)",
    ),
    ("# SPDX-License-Identifier: MIT OR BUSL-1.1", UNRECOGNISED),
    ("# SPDX-License-Identifier: MIT AND BUSL-1.1", UNRECOGNISED),
    ("# SPDX-License-Identifier: GPL-3.0 AND ISC OR MIT", UNRECOGNISED),
    ("# SPDX-License-Identifier: (MIT OR ISC AND GPL-3.0)", UNRECOGNISED),
    (
        "# SPDX-License-Identifier: (MIT OR Apache-2.0) WITH Commons-Clause",
        UNRECOGNISED,
    ),
    ("# SPDX-License-Identifier: MIT OR ", UNRECOGNISED),
    (
        "// Use of this source code is governed by the ISC license\n// that can be found in the LICENSE file.",
        "ISC",
    ),
    (
        "# Licensed under the ISC License. See License.txt in the project root for\n# license information.",
        "ISC",
    ),
    (":license: MIT, see LICENSE for more details.", "MIT"),
    ("# GPLv3", "GPL-3.0"),
    ("# Copyright 2020 Nobody - GPL v3", "GPL-3.0"),
    ("Photo: CC BY-NC 4.0", "CC-BY-NC-4.0"),
    ("Photo: CC BY-NC 3.0", UNRECOGNISED),
    ("This file is not licensed under the MIT License.", UNRECOGNISED),
    ("# This file isn't released under the MIT licence any more.", UNRECOGNISED),
    ("# Licensed under the MIT License, for non-commercial use.", UNRECOGNISED),
    (
        "# Licensed under the MIT License.\n# Commercial use is prohibited.",
        UNRECOGNISED,
    ),
    ("# Copyright 2020 Nobody, for internal use only", UNRECOGNISED),
    (
        "# Licensed under the MIT License or the GNU General Public License, version 2.",
        UNRECOGNISED,
    ),
    ("# Licensed under the Widget Source License 1.0.", UNRECOGNISED),
    ("# Copyright 2020 Nobody, formerly licensed under the MIT License.", UNRECOGNISED),
    ("# BSD-3-Clause", "BSD-3-Clause"),
    ("// Widget License 2.0", UNRECOGNISED),
    ("# Copyright 2020 Nobody. Proprietary.", UNRECOGNISED),
    ("/* Unauthorized copying of this file is strictly prohibited */", UNRECOGNISED),
    ("-- Made available under EUPL-1.2", UNRECOGNISED),
    (
        SHORT_LICENSE_TEXTS["Apache-2.0"]
        .replace("Apache", "Widget")
        .replace("apache", "example"),
        UNRECOGNISED,
    ),
    (SHORT_LICENSE_TEXTS["GPL-2.0"].replace("2 of", "4 of"), UNRECOGNISED),
    (
        "# A parser that does not backtrack.\n#\n# It is released under the MIT licence",
        "MIT",
    ),
    (
        f"# SPDX-License-Identifier: MIT{CODE}# The next part is licensed under GPLv2.{CODE}",
        "GPL-2.0 AND MIT",
    ),
    (LONG_LICENSE_TEXTS["GPL-2.0"], "GPL-2.0"),
]
# (file content, expected license) for LICENSE files.
LICENSE_FILES = [
    *(
        (
            f"Widgets\n=======\n{COPYRIGHT_NOTICE}\n{text.replace('http:', 'https:')}",
            name,
        )
        for name, text in LONG_LICENSE_TEXTS.items()
    ),
    (LONG_LICENSE_TEXTS["Apache-2.0"].partition("APPENDIX")[0], "Apache-2.0"),
    (f"Zero-Clause BSD\n\n{SHORT_LICENSE_TEXTS['0BSD']}", "0BSD"),
    (
        f"The MIT Licence (MIT)\n\nCopyright (c) Nobody and friends\n\n{wrap_text(MIT, 40)}",
        "MIT",
    ),
    (
        wrap_text(re.sub("(?i)the copyright holders?", "Example Widgets", BSD)),
        "BSD-3-Clause",
    ),
    (
        MIT.replace(
            "THE SOFTWARE IS",
            "The Software shall be used for Good, not Evil. THE SOFTWARE IS",
        ),
        UNRECOGNISED,
    ),
    (
        BSD.replace(
            "Neither", "All advertising materials must mention Example Widgets. Neither"
        ),
        UNRECOGNISED,
    ),
    (
        f"This does not grant the right to sell the software.\n\n{LONG_LICENSE_TEXTS['Apache-2.0']}",
        UNRECOGNISED,
    ),
    (
        f"Widgets is for paying customers. Its logo is licensed under the MIT License. {generate_text(1, 60)}",
        UNRECOGNISED,
    ),
    (f"{MIT}\n\n{LONG_LICENSE_TEXTS['GPL-3.0'][:9_000]}", UNRECOGNISED),
    (
        re.sub(r"GNU\s+General", "GNU Affero General", LONG_LICENSE_TEXTS["GPL-3.0"]),
        UNRECOGNISED,
    ),
    ("", UNRECOGNISED),
]


def make_files_df(spark, entries):
    entries_with_ids = [(n, *entry) for n, entry in enumerate(entries)]
    return spark.createDataFrame(
        entries_with_ids, "doc_id long, repo string, path string, text string"
    ).coalesce(2)


class DenseIndex:
    """Reference TF-IDF index that represents vectors as dictionaries, with one template per license."""

    def __init__(self, templates):
        self.templates = templates
        self.held_by = Counter(
            term for text in templates.values() for term in self.terms(text)
        )

    def terms(self, text):
        words = re.findall(r"\w+", text.lower())
        return Counter([*words, *pairwise(words)])

    def unit(self, text):
        inverse_doc_freq = {
            term: (1 + len(self.templates)) / (1 + max(self.held_by[term], 1))
            for term in self.terms(text)
        }
        weights = {
            term: (1 + math.log(n)) * (1 + math.log(inverse_doc_freq[term]))
            for term, n in self.terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def cosine(self, text, name):
        return sum(
            weight * self.unit(self.templates[name]).get(term, 0)
            for term, weight in self.unit(text).items()
        )

    def verdict(self, text):
        best, runner_up, *_ = sorted(
            self.templates, key=lambda name: -self.cosine(text, name)
        )
        score = self.cosine(text, best)
        text_terms = self.terms(text)
        template_terms = self.terms(self.templates[best])
        margin = (score - self.cosine(text, runner_up)) / (
            1 - self.cosine(self.templates[best], runner_up)
        )
        disqualifying_terms = {*QUALIFIERS, *self.templates} - {best}
        is_match = (
            score >= 0.5
            and margin > 0.2
            and best in text_terms
            and all(
                text_terms[word] <= template_terms[word] for word in disqualifying_terms
            )
        )
        return best if is_match else UNRECOGNISED


def test_cosine_similarities_match_dense_reference(spark):
    reference = DenseIndex({"A": "one two two three", "B": "Two, four 2", "C": "five"})
    notices = {1: "two two two three six", 2: "five", 3: "seven", 4: ""}
    index = TemplateIndex(
        spark.createDataFrame(
            reference.templates.items(), "license string, text string"
        )
    )
    actual_df = index.cosines(
        spark.createDataFrame(notices.items(), "notice int, text string")
    )
    expected = {
        (key, name): reference.cosine(text, name)
        for key, text in notices.items()
        for name in reference.templates
    }
    expected = {pair: score for pair, score in expected.items() if score}
    assert {row[:2]: row[2] for row in rows(actual_df)} == pytest.approx(
        expected, abs=1e-6
    )


def test_scan_with_custom_templates_matches_reference_directory_traversal(spark):
    reference = DenseIndex(
        {
            "beer": "take this and buy me a beer some day",
            "tea": "take this and buy me a tea some day",
            "cards": "whoever likes it sends cards to all friends",
        }
    )
    rng = random.Random(1)
    vocabulary = [
        *" ".join(reference.templates.values()).split(),
        "not",
        "only",
        "soon",
    ]

    def make_noisy_notice():
        words = rng.choice(list(reference.templates.values())).split()
        return " ".join(
            words[:3]
            + [
                word if rng.random() < 0.8 else rng.choice(vocabulary)
                for word in words[3:]
            ]
        )

    notices = {}
    for n in range(400):
        name = rng.choice([f"{n}.py"] * 8 + ["LICENSE", "COPYING"])
        file_key = rng.choice(["r", "s", None]), PurePosixPath(
            *rng.choices("abc", k=rng.randint(0, 4)), name
        )
        notices[file_key] = (
            make_noisy_notice() if name.isupper() or rng.random() < 0.2 else None
        )

    def resolve_license(repo, path):
        if notices[repo, path]:
            return reference.verdict(notices[repo, path]), str(path)
        for folder in path.parents:
            if license_paths := [
                folder / name
                for name in ("COPYING", "LICENSE")
                if (repo, folder / name) in notices
            ]:
                names = sorted(
                    {
                        reference.verdict(notices[repo, license_path])
                        for license_path in license_paths
                    }
                )
                return (
                    UNRECOGNISED if UNRECOGNISED in names else " AND ".join(names)
                ), str(license_paths[0])
        return None, None

    entries = [
        (repo, str(path), f"# {text or ''}{CODE * bool(path.suffix)}")
        for (repo, path), text in notices.items()
    ]
    templates_df = spark.createDataFrame(
        reference.templates.items(), "license string, text string"
    )
    expected = [(n, *resolve_license(*file_key)) for n, file_key in enumerate(notices)]
    assert (
        rows(
            scan_licenses(make_files_df(spark, entries), templates_df),
            "id",
            "license",
            "stated_in",
        )
        == expected
    )
    assert {row[1] for row in expected} > {*reference.templates, UNRECOGNISED}


def test_detects_headers_in_any_comment_style_and_position(spark):
    comment_prefixes = ("# ", " * ")
    cases = [
        (name, textwrap.indent(COPYRIGHT_NOTICE + text, prefix) + CODE)
        for name, text in SHORT_LICENSE_TEXTS.items()
        for prefix in comment_prefixes
    ]
    cases += [
        (
            "GPL-2.0",
            f"// SPDX-License-Identifier: GPL-2.0-only\n// {generate_text(1, 200)}{CODE}",
        ),
        (
            "MIT",
            f"{generate_text(2, 200_000)}\nCopyright 2020 Nobody. Released under the MIT license",
        ),
        (
            "CC-BY-SA-4.0",
            f"{generate_text(3, 50)}\r\nThis text is licensed under CC BY-SA 4.0.\r\n{generate_text(4, 50)}",
        ),
        (None, "The fishing licence costs more in summer."),
        (None, "# The use of this class is simple. This source code is easy to read."),
        (None, "# Copyright 2020 Nobody" + CODE),
        (None, ""),
        (None, None),
    ]
    scanned_df = scan_licenses(
        make_files_df(
            spark, [("r", f"{n}.py", text) for n, (_, text) in enumerate(cases)]
        )
    )
    assert rows(scanned_df, "id", "license") == [
        (n, name) for n, (name, _) in enumerate(cases)
    ]


def test_explicit_terms_are_not_misclassified_or_overridden_by_parent_license(spark):
    entries = [("r", f"{n}.py", text) for n, (text, _) in enumerate(MARKED_FILES)]
    entries += [
        ("r", f"{n}/LICENSE", text) for n, (text, _) in enumerate(LICENSE_FILES)
    ]
    *actual, _ = rows(
        scan_licenses(make_files_df(spark, [*entries, ("r", "LICENSE", MIT)])),
        "id",
        "license",
        "origin",
    )
    cases = [(text[:70], name) for text, name in MARKED_FILES + LICENSE_FILES]
    mismatches = [
        (*case, *row)
        for case, row in zip(cases, actual, strict=True)
        if row[1] != case[1]
    ]
    assert not mismatches, "\n".join(map(str, mismatches))
    assert "inherited" not in {origin for *_, origin in actual}


@pytest.mark.parametrize(
    "unknown", [("MPL-1.1", "LGPL-2.0", "GPL-1.0", "GFDL-1.2"), ("GPL-2.0", "LGPL-2.1")]
)
def test_full_text_without_template_does_not_match_similar_license(spark, unknown):
    templates_df = build_default_templates(spark).where(f"license NOT IN {unknown}")
    scanned_df = scan_licenses(
        make_files_df(
            spark, [(name, "COPYING", LONG_LICENSE_TEXTS[name]) for name in unknown]
        ),
        templates_df,
    )
    assert rows(scanned_df, "repo", "license") == [
        (name, UNRECOGNISED) for name in sorted(unknown)
    ]


def test_file_inherits_from_nearest_license_file_in_same_repository(spark):
    cases = [
        (
            "r",
            "LICENSE",
            f"MIT License\n\n{COPYRIGHT_NOTICE}\n{SHORT_LICENSE_TEXTS['MIT']}",
            "MIT",
            "license_file",
            "LICENSE",
        ),
        ("r", "a.py", CODE, "MIT", "inherited", "LICENSE"),
        ("r", "a.py", CODE, "MIT", "inherited", "LICENSE"),
        ("r", "src/license.py", None, "MIT", "inherited", "LICENSE"),
        (
            "r",
            "lib/COPYING.txt",
            SHORT_LICENSE_TEXTS["GPL-3.0"],
            "GPL-3.0",
            "license_file",
            "lib/COPYING.txt",
        ),
        ("r", "/lib//deep/./er/b.py", CODE, "GPL-3.0", "inherited", "lib/COPYING.txt"),
        (
            "r",
            "lib/own.py",
            "# SPDX-License-Identifier: ISC",
            "ISC",
            "header",
            "lib/own.py",
        ),
        ("r", "library/c.py", CODE, "MIT", "inherited", "LICENSE"),
        (
            "r",
            "vendor/Licence.md",
            "Ask us first.",
            "NOASSERTION",
            "license_file",
            "vendor/Licence.md",
        ),
        ("r", "vendor/d.py", CODE, "NOASSERTION", "inherited", "vendor/Licence.md"),
        ("r", None, CODE, None, None, None),
        ("other", "lib/e.py", CODE, None, None, None),
        (
            None,
            "LICENSE-MIT",
            SHORT_LICENSE_TEXTS["MIT"],
            "MIT",
            "license_file",
            "LICENSE-MIT",
        ),
        (
            None,
            "LICENSE-ISC",
            SHORT_LICENSE_TEXTS["ISC"],
            "ISC",
            "license_file",
            "LICENSE-ISC",
        ),
        (None, "f.py", CODE, "ISC AND MIT", "inherited", "LICENSE-ISC"),
    ]
    scanned_df = scan_licenses(make_files_df(spark, [case[:3] for case in cases]))
    assert rows(scanned_df, "id", "license", "origin", "stated_in") == [
        (n, *case[3:]) for n, case in enumerate(cases)
    ]


def test_license_file_reference_inherits_only_if_license_family_matches(spark):
    notice = "Use of this source code is governed by a BSD-style\nlicense that can be found in the LICENSE file."
    header = textwrap.indent(COPYRIGHT_NOTICE + notice, "// ")
    cases = [
        (
            "LICENSE",
            COPYRIGHT_NOTICE + SHORT_LICENSE_TEXTS["BSD-3-Clause"],
            "BSD-3-Clause",
            "license_file",
        ),
        ("src/a.go", header + CODE, "BSD-3-Clause", "inherited"),
        (
            "src/a.py",
            f":license: BSD, see LICENSE for details.\n{CODE}",
            "BSD-3-Clause",
            "inherited",
        ),
        (
            "src/older.py",
            f":license: BSD 4-Clause, see LICENSE for details.\n{CODE}",
            UNRECOGNISED,
            "header",
        ),
        (
            "src/other_family.go",
            header.replace("a BSD", "an MIT") + CODE,
            UNRECOGNISED,
            "header",
        ),
        (
            "src/denied.go",
            header.replace("is governed", "is not governed") + CODE,
            UNRECOGNISED,
            "header",
        ),
        (
            "src/restricted.go",
            f"{header}\n// Commercial use is prohibited.{CODE}",
            UNRECOGNISED,
            "header",
        ),
        (
            "src/mixed.go",
            f"{header}{CODE}// Licensed under GPLv3.",
            UNRECOGNISED,
            "header",
        ),
        ("src/reserved.go", f"// {COPYRIGHT_NOTICE}{CODE}", PROPRIETARY, "header"),
        ("web/LICENSE", SHORT_LICENSE_TEXTS["MIT"], "MIT", "license_file"),
        ("web/a.ts", header.replace("a BSD", "an MIT") + CODE, "MIT", "inherited"),
        ("web/copied.go", header + CODE, UNRECOGNISED, "header"),
        (
            "either/LICENSE",
            "SPDX-License-Identifier: BSD-2-Clause OR MIT",
            "BSD-2-Clause OR MIT",
            "license_file",
        ),
        ("either/a.go", header + CODE, UNRECOGNISED, "header"),
        ("circle/LICENSE", notice, UNRECOGNISED, "license_file"),
        ("circle/a.go", header + CODE, UNRECOGNISED, "inherited"),
        (None, header + CODE, UNRECOGNISED, "header"),
    ]
    scanned_df = scan_licenses(
        make_files_df(spark, [("r", *case[:2]) for case in cases])
    )
    assert rows(scanned_df, "id", "license", "origin", "score = 0") == [
        (n, name, origin, name == UNRECOGNISED)
        for n, (_, _, name, origin) in enumerate(cases)
    ]


@pytest.mark.parametrize(
    "allowed, permitted",
    [((), []), ({"MIT"}, [0, 1]), ({"ISC"}, []), (["ISC", "Apache-2.0"], [1, 3])],
)
def test_expression_is_permitted_if_every_clause_has_an_allowed_license(
    spark, allowed, permitted
):
    expressions = [
        "MIT",
        "Apache-2.0 OR MIT",
        "GPL-3.0 AND MIT",
        "(Apache-2.0 OR MIT) AND ISC",
        "MIT-0",
        UNRECOGNISED,
        None,
    ]
    scanned_df = spark.createDataFrame(enumerate(expressions), "id int, license string")
    assert rows(
        scanned_df.withColumn("license", is_permitted(scanned_df.license, allowed))
    ) == [(n, n in permitted) for n in range(len(expressions))]


def test_detects_sample_corpus_notices_without_python_udfs(spark, data_root, capsys):
    license_by_phrase = {
        "MIT L": "MIT",
        "Apache L": "Apache-2.0",
        "GNU G": "GPL-3.0",
        "BY-NC": "CC-BY-NC-4.0",
    }
    license_by_phrase["All rights"] = PROPRIETARY
    docs = read_documents(spark, str(data_root / "sf0.01"))
    scanned_df = scan_licenses(docs, repo_col="source", path_col="doc_id")
    assert rows(scanned_df, "id", "license") == [
        (
            doc_id,
            next(
                (name for phrase, name in license_by_phrase.items() if phrase in text),
                None,
            ),
        )
        for doc_id, text in rows(docs, "doc_id", "text")
    ]
    scanned_df.explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )
