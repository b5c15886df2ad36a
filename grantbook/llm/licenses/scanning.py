"""Detect file licences and propagate them down the directory tree, using only built-in Spark functions.

The scan is conservative: unrecognised terms are never treated as a known licence, and never fall back to a
licence inherited from a parent directory.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantbook.functions.expressions import aggregate
from grantbook.functions.joins import join_on
from grantbook.llm.frames import (
    quoted_col,
    look_up,
    materialize,
    materialize_narrow,
    sanitize_text,
)
from grantbook.llm.licenses.matching import TemplateIndex
from grantbook.llm.licenses.notices import NoticeFinder, split_alternatives
from grantbook.llm.licenses.templates import (
    PROPRIETARY,
    REFERRAL_SUFFIX,
    build_default_templates,
)

# The SPDX value for licence terms that are declared but not recognised.
UNRECOGNISED = "NOASSERTION"

_LICENSE_FILE_PATTERN = r"(?i)^((un)?licen[sc]e|copying)([-_][\w-]+(\.\d+)*)?(\.(txt|md|rst|lesser|lib|apache|bsd|gpl|mit))?$"
_GRANTED, _GRANTED_HERE, _GRANTED_ABOVE = (
    f"array_remove({terms}.licenses, '{PROPRIETARY}')"
    for terms in ("terms", "own", "above.terms")
)
_REFERS_TO_INHERITED_LICENSE = f"""NOT is_license_file AND size({_GRANTED_HERE}) > 0 AND {_GRANTED_HERE} =
    array_distinct(transform({_GRANTED_ABOVE}, name -> regexp_replace(name, '-[^ ]*', '') || '{REFERRAL_SUFFIX}'))"""
_IS_UNRESOLVED = f"exists(terms.licenses, name -> name = '{UNRECOGNISED}' OR endswith(name, '{REFERRAL_SUFFIX}'))"
_LICENSE_EXPR = f"""CASE WHEN {_IS_UNRESOLVED} THEN '{UNRECOGNISED}'
    WHEN terms.licenses = array('{PROPRIETARY}') THEN '{PROPRIETARY}'
    WHEN size({_GRANTED}) = 1 THEN {_GRANTED}[0]
    ELSE array_join(transform({_GRANTED}, name -> if(contains(name, ' OR '), '(' || name || ')', name)), ' AND ') END"""


def scan_licenses(
    files: DataFrame,
    templates: DataFrame | None = None,
    min_score: float = 0.5,
    min_margin: float = 0.2,
    id_col: str = "doc_id",
    repo_col: str = "repo",
    path_col: str = "path",
    text_col: str = "text",
) -> DataFrame:
    """Detect the licence of each row in ``files``. Only ``id``, ``repo`` and ``path`` are passed through, plus:

    - ``license``: the applicable licences, sorted and joined by `` AND ``, with their minimum cosine similarity as
      ``score``. OR expressions from SPDX tags are preserved, as in ``(Apache-2.0 OR MIT) AND ISC``;
    - ``origin``: ``header``, ``license_file`` or ``inherited``. Null, like the other results, if nothing is declared;
    - ``stated_in``: the path of the declaring file, or the first path if there are several.

    Licence files such as LICENSE or COPYING are matched on their full text. Other files are matched on notices found
    anywhere in them, regardless of length. A file with no notices inherits from the licence files in the nearest
    enclosing directory of its repository. If any notice fails the checks in :mod:`~grantbook.llm.licenses.matching`,
    or a licence file has no notices, the result is ``NOASSERTION`` with score 0. A bare "all rights reserved" applies
    only when there is no other notice. A header that refers to the licence file, e.g. for "a BSD-style license",
    inherits if every licence declared there is in that family, and otherwise also gives ``NOASSERTION``.

    Null or empty text has no notices, a file with a null path inherits nothing, and a null repo is treated as its
    own repository. Ids are only passed through, so they may be duplicated or null. Empty input gives empty output.
    """
    index = TemplateIndex(
        build_default_templates(files.sparkSession) if templates is None else templates
    )
    path_parts = F.array_remove(F.array_remove(F.split(F.col("path"), "/"), ""), ".")
    normalized_files = files.select(
        quoted_col(id_col).alias("id"),
        quoted_col(repo_col).alias("repo"),
        quoted_col(path_col).cast("string").alias("path"),
        F.lower(sanitize_text(text_col)).alias("text"),
    ).withColumn(
        "is_license_file",
        F.coalesce(
            F.try_element_at(path_parts, F.lit(-1)).rlike(_LICENSE_FILE_PATTERN),
            F.lit(False),
        ),
    )
    file_notices = materialize(
        normalized_files.select(
            *("id", "repo", "path", "is_license_file"),
            F.array_join(
                F.slice(path_parts, 1, F.greatest(F.size(path_parts) - 1, F.lit(0))),
                "/",
            ).alias("directory"),
            NoticeFinder(index.texts)
            .notices(F.col("text"), F.col("is_license_file"))
            .alias("notices"),
        ).selectExpr(
            "*",
            "if(size(notices) > 0, unhex(sha2(to_json(notices), 256)), NULL) AS wording",
        )
    )
    scored_files = look_up(
        file_notices.where("wording IS NOT NULL"),
        _terms(file_notices, index, min_score, min_margin),
        "wording",
    )
    unrecognised_terms = (
        f"named_struct('licenses', array('{UNRECOGNISED}'), 'score', 0D)"
    )
    file_terms = scored_files.unionByName(
        file_notices.where("wording IS NULL"), allowMissingColumns=True
    ).selectExpr(
        *("id", "repo", "path", "directory", "is_license_file"),
        f"coalesce(terms, if(is_license_file, {unrecognised_terms}, NULL)) AS own",
    )
    with_inherited = look_up(
        file_terms,
        _resolve_inherited_terms(file_notices, file_terms),
        "repo",
        "directory",
    )
    with_inherited = with_inherited.withColumn(
        "own", F.expr(f"if({_REFERS_TO_INHERITED_LICENSE}, NULL, own)")
    )
    return with_inherited.withColumn(
        "terms", F.coalesce("own", "above.terms")
    ).selectExpr(
        *("id", "repo", "path"),
        f"{_LICENSE_EXPR} AS license",
        f"if({_IS_UNRESOLVED}, 0D, terms.score) AS score",
        """CASE WHEN is_license_file THEN 'license_file' WHEN own IS NOT NULL THEN 'header'
                WHEN above IS NOT NULL THEN 'inherited' END AS origin""",
        "if(own IS NULL, above.path, path) AS stated_in",
    )


def is_permitted(license: Column, allowed: Collection[str]) -> Column:
    """Check whether ``allowed`` licences alone satisfy a ``license`` from :func:`scan_licenses`. False for null."""
    conjuncts = F.transform(
        F.split(F.translate(license, "()", ""), " AND "),
        lambda conjunct: F.split(conjunct, " OR "),
    )
    is_satisfied = F.forall(
        conjuncts,
        lambda alternatives: F.exists(
            alternatives, lambda name: name.isin(list(allowed))
        ),
    )
    return F.coalesce(is_satisfied, F.lit(False))


def _terms(
    file_notices: DataFrame, index: TemplateIndex, min_score: float, min_margin: float
) -> DataFrame:
    """Return the licence ``terms`` for each ``wording`` hash. Notices are deduplicated so each is scored once."""
    notices = file_notices.selectExpr(
        "wording", "posexplode(notices) AS (place, text)"
    ).distinct()
    alternatives = notices.withColumn(
        "text", F.explode(split_alternatives(F.col("text")))
    )
    alternatives = materialize(
        alternatives.selectExpr("*", "unhex(sha2(text, 256)) AS notice")
    )
    matches = index.recognise(
        alternatives.select("notice", "text").distinct(), min_score, min_margin
    )
    scored = look_up(alternatives.drop("text"), matches, "notice").fillna(
        {"license": UNRECOGNISED, "score": 0.0}
    )
    notice_licenses = aggregate(
        scored,
        ["wording", "place"],
        choices="sort_array(collect_set(license))",
        score="min(score)",
    )
    license_expr = f"if(array_contains(choices, '{UNRECOGNISED}'), '{UNRECOGNISED}', array_join(choices, ' OR '))"
    terms_expr = f"struct(sort_array(collect_set({license_expr})) AS licenses, min(score) AS score)"
    return materialize_narrow(aggregate(notice_licenses, ["wording"], terms=terms_expr))


def _resolve_inherited_terms(
    file_notices: DataFrame, file_terms: DataFrame
) -> DataFrame:
    """For each directory with files, return the terms of the nearest licence files in or above it as ``above``."""
    licenses_expr = (
        "sort_array(array_distinct(flatten(collect_set(own.licenses)))) AS licenses"
    )
    directory_terms = aggregate(
        file_terms.where("is_license_file"),
        ["repo", "directory AS ancestor"],
        above=f"struct(struct({licenses_expr}, min(own.score) AS score) AS terms, min(path) AS path)",
    )
    directories = (
        file_notices.where("directory IS NOT NULL")
        .select("repo", "directory")
        .distinct()
    )
    ancestors = directories.selectExpr(
        "*",
        "explode(sequence(0, if(directory = '', 0, size(split(directory, '/'))))) AS depth",
    ).selectExpr("*", "substring_index(directory, '/', depth) AS ancestor")
    candidates = join_on(ancestors, directory_terms, ["repo", "ancestor"])
    return aggregate(candidates, ["repo", "directory"], above="max_by(above, depth)")
