"""Match licence notices against templates, keeping only high-confidence matches.

Notices and templates are sparse TF-IDF vectors of unigrams and bigrams. Dot products are computed by joining on the
term, so a notice is only compared with templates that share a term with it. A few words can change the meaning of a
licence entirely, so the most similar template must pass three more checks:

- **Similarity threshold.** The longer the template, the closer to 1 the cosine similarity must be.
- **Margin.** The notice must be clearly closer to this template than to the best match from any other licence.
- **Keywords.** The notice must contain the template's licence name and version, and must not add a negation, a
  restriction or the name of another licence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantbook.functions.expressions import aggregate, is_one_of
from grantbook.functions.joins import LookupTable, join_on, lookup_join
from grantbook.llm.frames import look_up, materialize, materialize_narrow, sanitize_text
from grantbook.llm.licenses.notices import QUALIFIERS, SPDX_TAG

# Templates with at most this many words only need to reach the minimum score.
SHORT_WORDS = 12

# Normalise equivalent spellings: licence/license, v2/2, 2.0/2 and n't/not.
_NORMALISATION_RULES = {
    "licenc": "licens",
    r"v(?=\d)": " ",
    r"(?<=\d)\.0(?!\d)": "",
    "n['’]t": " not",
}
_WORD_PATTERN = r"\d++(?:\.\d++)?|\p{L}++"


class TemplateIndex:
    """Materialized, L2-normalised TF-IDF vectors for ``templates_df``, which has ``license`` and ``text`` columns.

    A term that occurs ``n`` times is weighted by ``1 + ln n`` times its smoothed IDF. IDF is computed over licences,
    so a file's result does not depend on other files. Out-of-vocabulary terms get the maximum IDF.
    """

    def __init__(self, templates_df: DataFrame):
        labelled_df = templates_df.where("license IS NOT NULL").select(
            "license", F.lower(sanitize_text("text")).alias("text")
        )
        self.texts = materialize_narrow(
            labelled_df.distinct().selectExpr(
                "*", "xxhash64(license, text) AS template"
            )
        )
        counts_df = materialize_narrow(_count_terms(self.texts, "template", "license"))
        self._n_licenses = counts_df.select("license").distinct().count()
        name_tokens = _words(F.lower("license"))
        flagged_df = counts_df.withColumns(
            {
                "is_name": F.array_contains(name_tokens, F.col("term")),
                "family": F.get(name_tokens, 0),
            }
        )
        self._terms = materialize_narrow(
            aggregate(
                flagged_df,
                ["term"],
                idf=f"1 + ln({1 + self._n_licenses} / (1 + count(DISTINCT license)))",
                is_family="bool_or(term <=> family)",
            )
        )
        weighted_df = lookup_join(flagged_df, self._terms, ["term"]).withColumn(
            "weight", F.expr("tf * idf")
        )
        template_stats_df = aggregate(
            weighted_df,
            ["template"],
            norm="sqrt(sum(weight * weight))",
            n_names="count_if(is_name)",
            n_words="sum(if(contains(term, ' '), 0, n))",
        )
        self._vectors = materialize_narrow(
            lookup_join(
                weighted_df, materialize_narrow(template_stats_df), ["template"]
            ).selectExpr(
                *("term", "template", "license", "n_names", "n_words"),
                *("is_name", "n AS n_in_template", "weight / norm AS unit"),
            )
        )
        self._postings = LookupTable(self._vectors)

    def cosines(self, notices_df: DataFrame) -> DataFrame:
        """Return the cosine similarity ``score`` of each notice against every template it shares a term with.

        ``notices_df`` must have a ``notice`` key column and a lower-case ``text`` column.
        """
        return self._scores(self._weighted(notices_df)).select(
            "notice", "license", "score"
        )

    def recognise(
        self, notices_df: DataFrame, min_score: float, min_margin: float
    ) -> DataFrame:
        """Return the ``license`` and ``score`` of each ``notice`` that passes all checks. SPDX tags must match exactly.

        The margin is the score gap to the second-best licence, as a fraction of the gap an exact match would have.
        """
        vectors_df = self._weighted(notices_df)
        scores_df = materialize(self._scores(vectors_df))
        best_match_expr = (
            "min(struct(-score AS rank, license, template, score, n_words, has_names))"
        )
        best_df = (
            aggregate(scores_df, ["notice"], best=best_match_expr)
            .select("notice", "best.*")
            .drop("rank")
        )
        threshold = f"if(is_tag, 1, 1 - {1 - min_score}D * sqrt(least(1, {SHORT_WORDS} / n_words)))"
        tags_df = notices_df.select(
            "notice", F.col("text").startswith(SPDX_TAG).alias("is_tag")
        )
        candidates_df = materialize_narrow(
            join_on(best_df, tags_df, ["notice"]).where(
                f"has_names AND score >= {threshold}"
            )
        )
        rejected_df = self._contested(candidates_df, scores_df, min_margin).union(
            self._qualified(candidates_df, vectors_df)
        )
        return join_on(
            candidates_df, materialize_narrow(rejected_df), ["notice"], "anti"
        ).select("notice", "license", "score")

    def _weighted(self, notices_df: DataFrame) -> DataFrame:
        return materialize(
            lookup_join(
                _count_terms(notices_df, "notice"), self._terms, ["term"], "left"
            ).selectExpr(
                *("notice", "term", "n"),
                f"tf * coalesce(idf, 1 + ln({1 + self._n_licenses} / 2)) AS weight",
                f"is_family OR {is_one_of('term', QUALIFIERS)} AS is_telling",
            )
        )

    def _scores(self, vectors_df: DataFrame) -> DataFrame:
        dot_products_df = aggregate(
            self._postings.join(vectors_df, ["term"]),
            ["notice", "template", "license", "n_words"],
            dot="sum(weight * unit)",
            has_names="count_if(is_name) = max(n_names)",
        )
        norms_df = aggregate(vectors_df, ["notice"], norm="sqrt(sum(weight * weight))")
        return join_on(dot_products_df, norms_df, ["notice"]).selectExpr(
            "* EXCEPT (dot, norm)", "round(dot / norm, 6) AS score"
        )

    def _contested(
        self, candidates_df: DataFrame, scores_df: DataFrame, min_margin: float
    ) -> DataFrame:
        matches_df = scores_df.selectExpr(
            "notice", "struct(score, template, license) AS rival"
        )
        alternatives_df = join_on(matches_df, candidates_df, ["notice"]).where(
            "rival.license <> license"
        )
        second_best_df = aggregate(
            alternatives_df, ["notice", "template", "score"], rival="max(rival)"
        )
        best_vectors_df = join_on(self._vectors, candidates_df, ["template"], "semi")
        similarities_df = aggregate(
            self._postings.join(
                best_vectors_df.selectExpr("term", "struct(template, unit) AS own"),
                ["term"],
            ),
            ["own.template AS template", "template AS other"],
            likeness="sum(own.unit * unit)",
        )
        comparison_df = look_up(
            second_best_df.withColumn("other", F.col("rival.template")),
            similarities_df,
            "template",
            "other",
        )
        return comparison_df.where(
            f"score - rival.score <= {min_margin}D * greatest(1 - coalesce(likeness, 0), 0)"
        ).select("notice")

    def _qualified(self, candidates_df: DataFrame, vectors_df: DataFrame) -> DataFrame:
        keywords_df = join_on(vectors_df.where("is_telling"), candidates_df, ["notice"])
        extra_keywords_df = keywords_df.where(
            ~F.array_contains(_words(F.lower("license")), F.col("term"))
        )
        allowed_df = self._vectors.select("template", "term", "n_in_template")
        return (
            look_up(extra_keywords_df, allowed_df, "template", "term")
            .where("n > coalesce(n_in_template, 0)")
            .select("notice")
        )


def _words(text: Column) -> Column:
    for pattern, replacement in _NORMALISATION_RULES.items():
        text = F.regexp_replace(text, pattern, replacement)
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


def _count_terms(texts_df: DataFrame, *keys: str) -> DataFrame:
    words_df = texts_df.select(*keys, _words(F.col("text")).alias("words"))
    bigrams_expr = "zip_with(words, slice(words, 2, size(words)), (first, second) -> concat(first, ' ', second))"
    terms_df = words_df.selectExpr(
        *keys, f"explode(concat(words, {bigrams_expr})) AS term"
    ).where("term IS NOT NULL")
    return aggregate(terms_df, [*keys, "term"], n="count(*)", tf="1 + ln(count(*))")
