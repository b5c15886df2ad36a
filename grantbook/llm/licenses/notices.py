"""Extract licence notices from text.

A *notice* is an SPDX tag, an "all rights reserved" statement, the full text of a licence file or, in any other
file, a block of consecutive legal sentences that contains a licensing phrase. The patterns for legal sentences and
licensing phrases are both extended from the templates, so neither can filter out a template's text.

All notices in a file apply, so an SPDX AND expression is split into separate notices. An OR expression remains
a single notice with several *alternatives*.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPDX_TAG = "spdx-license-identifier:"

# Phrases that indicate licence terms, recognised or not. A space matches any sequence of non-word characters.
_LICENSE_PHRASES = (
    *(
        "licen[sc]ed (under|to|for|as)",
        "under the terms",
        "hereby granted",
        "redistribution and use",
    ),
    *(
        r"(under|governed by|covered by|subject to) [^.]{0,80}licen[sc]e",
        "permission (is granted )?to (use|copy)",
    ),
    *(
        "(public|source|software|commercial|apache|bsd|mit|isc|artistic|zlib) (style )?licen[sc]ed?",
        "unlicensed?",
    ),
    *(
        "licen[sc]e(?=:)",
        "(?<=@)licen[sc]e",
        r"licen[sc]e (agreement|(v|version )?\d++\.\d)",
    ),
    *("public domain", "creative commons", "cc-by", "cc by (nc|nd|sa|[1-4])"),
    *(
        r"[al]?gpl(v\d)?",
        r"([em]pl|bsd) \d",
        "busl",
        "sspl",
        "eupl",
        "cddl",
        "gfdl",
        "wtfpl",
    ),
    *(
        "non-?commercial",
        "(no|not for) commercial",
        "(internal|personal|research|evaluation) (use|purposes) only",
    ),
    *(
        r"(proprietary|confidential)(?=\.?\h*+(\n|\z))",
        "(proprietary|confidential) and (proprietary|confidential)",
    ),
    *("(file|code|software) is proprietary", "unauthori[sz]ed (copying|distribution)"),
    *("(do|may) not (be )?(re)?distributed?", "found in the licen[sc]e"),
)
# Keywords that mark a sentence as a continuation of a notice.
_LEGAL_WORDS = r"licen[sc]|copyright|permi[st]|warrant|liab|conditions|disclaim|distribut|commercial|prohibit|forbid"
# Words that negate, restrict or modify a licence.
QUALIFIERS = """
    not no never non except exception only prohibited forbidden formerly previously dual proprietary confidential
    commercial noncommercial noderivatives sharealike nc nd sa affero lesser advertising clause""".split()
# Words that can start a notice before its first legal keyword.
_OPENING_WORDS = (
    "software",
    "program",
    "library",
    "code",
    "file",
    "work",
    "terms",
    r"\w+n['’]t",
)

_TAG_LINE = rf"{SPDX_TAG}[\w \t.+():-]*+"
_BRACKETED_CHOICE = r"\((?![^()]*\sand\s)[^()]*+\)"
_RIGHTS_RESERVED = r"all\s++rights\s++reserved"
_COPYRIGHT = r"copyright\s*+(\(c\)|©|:|\d{4})|©|\(c\) ?\d{4}"
_COMMENT = r"[ \t]*+(#|//|/\*|\*|--|;|%|<!--)"
# Matches the last line of a comment block, or the line just before one.
_COMMENT_BOUNDARY = (
    rf"(?m)^({_COMMENT}.*+\n(?!{_COMMENT})|(?!{_COMMENT}).++\n(?={_COMMENT}))"
)
_SENTENCE_END = r"(?<=[.!?])\s|\n[^\p{L}\p{N}\n]*+\n"
_RAW_WORD = r"[\p{L}\p{N}]++"
_CUE_WORDS, _MAX_CUES = 3, 50_000
_SEPARATOR = "\x1e"


class NoticeFinder:
    """Extracts notices from lower-case text, including any worded like a template's ``text``."""

    def __init__(self, templates: DataFrame):
        self._claim = _build_phrase_pattern(_LICENSE_PHRASES)
        unmatched_templates = templates.where(
            ~F.col("text").rlike(f"{SPDX_TAG}|{_RIGHTS_RESERVED}|{self._claim}")
        )
        self._claim = _build_phrase_pattern(
            [*_LICENSE_PHRASES, *_get_leading_phrases(unmatched_templates)]
        )
        notice_start = f"{_LEGAL_WORDS}|{self._claim}|{_build_phrase_pattern([*QUALIFIERS, *_OPENING_WORDS])}"
        # Matches unrelated leading lines that are attached to a notice only because they lack a full stop.
        self._lead_in = rf"\A((?!.*({notice_start})).*+\n)*+(?=.*({notice_start}))"
        # A sentence with no words, such as a clause number, does not end a block of legal sentences.
        self._legal = rf"\A(?!(?s).*\p{{L}}{{2}})|{_LEGAL_WORDS}|{self._claim}"
        sentences = templates.select(
            F.explode(_split_sentences(self.wording(F.col("text")))).alias("text")
        )
        self._legal += rf"|\A\W*+{_build_phrase_pattern(_get_leading_phrases(sentences.where(~F.col('text').rlike(self._legal))))}"

    def notices(self, text: Column, is_license_file: Column) -> Column:
        """Return an array of the distinct notices in ``text``."""
        masked_sentences = F.transform(
            _split_sentences(self.wording(text)),
            lambda s: F.when(s.rlike(self._legal), s).otherwise(_SEPARATOR),
        )
        license_blocks = F.filter(
            F.split(F.array_join(masked_sentences, " "), _SEPARATOR),
            lambda block: block.rlike(self._claim),
        )
        license_blocks = F.transform(
            license_blocks, lambda block: F.regexp_replace(block, self._lead_in, "")
        )
        full_text = F.filter(
            F.array(self.wording(text)),
            lambda cleaned_text: cleaned_text.rlike(_RAW_WORD),
        )
        tags = F.regexp_extract_all(text, F.lit(_TAG_LINE), 0)
        all_notices = F.concat(
            F.when(is_license_file, full_text)
            .when(text.rlike(self._claim), license_blocks)
            .otherwise(F.array()),
            F.flatten(
                F.transform(
                    tags,
                    lambda tag: _split_conjuncts(
                        F.regexp_replace(tag, "-only|-or-later", "")
                    ),
                )
            ),
            F.regexp_extract_all(text, F.lit(_RIGHTS_RESERVED), 0),
        )
        return F.array_distinct(F.transform(all_notices, lambda notice: F.trim(notice)))

    def wording(self, text: Column) -> Column:
        """Strip SPDX tags, "all rights reserved", and copyright attributions (which carry no licence terms)."""
        attribution_pattern = rf"({_COPYRIGHT}).{{0,200}}?(?={self._claim}|{_build_phrase_pattern(QUALIFIERS)}|licen[sc]|\. |\n|\z)"
        return F.regexp_replace(
            F.regexp_replace(text, r"\r\n?", "\n"),
            f"{_TAG_LINE}|{_RIGHTS_RESERVED}|{attribution_pattern}",
            " ",
        )


def split_alternatives(notice: Column) -> Column:
    """Split an SPDX tag into an array of its OR alternatives. Any other notice gives a single-element array."""
    return F.when(notice.startswith(SPDX_TAG), _split_operands(notice, "or")).otherwise(
        F.array(notice)
    )


def _split_conjuncts(tag: Column) -> Column:
    """Split ``tag`` into one tag per AND operand. AND has higher precedence, so a top-level OR prevents the split."""
    has_top_level_or = F.regexp_replace(tag, _BRACKETED_CHOICE, "").rlike(r"\sor\s")
    return F.when(has_top_level_or, F.array(tag)).otherwise(_split_operands(tag, "and"))


def _split_operands(tag: Column, operator: str) -> Column:
    return F.split(
        F.regexp_replace(tag, rf"\s{operator}\s", f"{_SEPARATOR}{SPDX_TAG} "),
        _SEPARATOR,
    )


def _split_sentences(text: Column) -> Column:
    return F.split(F.regexp_replace(text, _COMMENT_BOUNDARY, "$0\n"), _SENTENCE_END)


def _build_phrase_pattern(phrases: Sequence[str]) -> str:
    alternatives = "|".join(phrases).replace(" ", r"\W++") or "(?!)"
    return rf"(?<![a-z])({alternatives})(?![a-z])"


def _get_leading_phrases(texts: DataFrame) -> list[str]:
    """Collect the first few words of each ``text`` into a sorted list of distinct phrases."""
    words = F.slice(F.regexp_extract_all("text", F.lit(_RAW_WORD), 0), 1, _CUE_WORDS)
    phrases = texts.select(F.array_join(words, " ")).distinct().take(_MAX_CUES + 1)
    if len(phrases) > _MAX_CUES:
        raise ValueError(
            f"the templates have more than {_MAX_CUES} sentences without a legal word"
        )
    return sorted(phrase for phrase, in phrases if phrase)
