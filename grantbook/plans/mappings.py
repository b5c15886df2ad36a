"""Parse the XML mapping documents that apply requests use to rename snapshot users.

<altusers><user><original>ann</original><new>bob</new></user>...</altusers>
"""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantbook.functions.expressions import login_type_code
from grantbook.plans.requests import filter_by_request_type

# XML tags of a mapping document. Each field uses the first of its tags with non-empty text.
_ROOT_TAG = "altusers"
_ENTRY_TAG = "user"
_FIELD_TAGS = {
    "original_user": ["original"],
    "new_user": ["new"],
    "default_schema": ["DefaultSchema"],
    "login_name": ["LoginName"],
    "login_type": ["logintype", "LoginType"],
}

RENAMES_TYPE = (
    f"array<struct<{', '.join(f'{field}: string' for field in _FIELD_TAGS)}>>"
)


def with_renames(requests: DataFrame) -> DataFrame:
    """Add the parsed mapping entries as ``renames`` and flag invalid documents with ``is_broken``.

    An invalid document must not be treated as empty, which would script every user under its original name.
    """
    return requests.withColumn("renames", _parse_mapping_xml("mapping_xml")).selectExpr(
        "*", "coalesce(mapping_xml, '') <> '' AND renames IS NULL AS is_broken"
    )


def parse_user_mappings(requests: DataFrame) -> DataFrame:
    """Return one row per entry in each apply request's mapping document, or a single ``invalid_mapping`` row."""
    documents = with_renames(
        filter_by_request_type(requests, "apply").where("mapping_xml <> ''")
    )
    entries = documents.selectExpr(
        "request_id",
        "is_broken",
        "posexplode(if(is_broken, array(NULL), renames)) AS (index, entry)",
    )
    return entries.selectExpr(
        "request_id",
        "if(is_broken, 0, index + 1) AS position",
        "entry.* EXCEPT (login_type)",
        f"{login_type_code('entry.login_type')} AS login_type",
        "if(is_broken, 'invalid_mapping', 'ok') AS status",
    )


def _parse_mapping_xml(column: str) -> Column:
    """Parse a document's entries; return null if it is malformed, has the wrong root or lacks a required name.

    ``from_xml`` would accept any root, any tag casing and trailing garbage, and ``xpath`` fails the
    whole job on one bad document, so this uses a strict parser. The functions are nested so that they
    are pickled by value, and executors do not need this package installed.
    """

    def get_field_text(entry, tags):
        elements = [element for element in map(entry.find, tags) if element is not None]
        return next(
            filter(None, ("".join(element.itertext()) for element in elements)), None
        )

    def parse_entries(document):
        from xml.etree import ElementTree

        try:
            root = ElementTree.fromstring(document)
        except ElementTree.ParseError:
            return None
        entries = [
            {field: get_field_text(entry, tags) for field, tags in _FIELD_TAGS.items()}
            for entry in root.iterfind(_ENTRY_TAG)
        ]
        has_required_fields = all(
            entry["original_user"] and entry["new_user"] for entry in entries
        )
        return entries if root.tag == _ROOT_TAG and has_required_fields else None

    @F.pandas_udf(RENAMES_TYPE)
    def parse_renames(documents: pd.Series) -> pd.Series:
        return pd.Series(
            [parse_entries(document) if document else None for document in documents],
            dtype=object,
        )

    return parse_renames(column)
