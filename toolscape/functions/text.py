"""Comparison keys for product names, websites and file names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    java_method,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    rtrim,
    trim,
    when,
)


def name_key(name: Column) -> Column:
    """Normalise a name to lowercase Unicode NFKC, collapsing and trimming whitespace. Return null if blank."""
    normalised = trim(regexp_replace(lower(_normalise_nfkc(name)), r"(?U)\s+", " "))
    return nullif(normalised, lit(""))


def website_key(website: Column) -> Column:
    """Strip a URL's scheme, ``www.``, query, fragment and trailing slashes. Return null if no dot remains."""
    return rtrim(_extract_host(website, stops="?#"), lit("/"))


def website_host(website: Column) -> Column:
    """Extract a URL's lowercase host without ``www.`` or port. Return null if it has no dot."""
    return _extract_host(website, stops="/?#:")


def natural_sort_key(name: Column) -> Column:
    """Return a sort key that orders embedded numbers numerically."""
    return regexp_replace(
        regexp_replace(name, "[0-9]+", "0" * 20 + "$0"),
        "(?<![0-9])0*([0-9]{20,})",
        "$1",
    )


def _extract_host(website: Column, stops: str) -> Column:
    pattern = rf"\A(?:https?://)?+(?:www\.)?+([^.{stops}]*+\.[^{stops}]*+)"
    return nullif(regexp_extract(trim(lower(website)), pattern, 1), lit(""))


def _normalise_nfkc(text: Column) -> Column:
    """Apply NFKC to non-ASCII text using Spark's bundled ICU library, since Spark SQL has no built-in for it."""
    normalised = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), text, lit(True)
    )
    return when(octet_length(text) > length(text), normalised).otherwise(text)
