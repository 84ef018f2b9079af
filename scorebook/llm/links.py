"""Parts of URLs, and the links by which a page says that it is another page, as built-in expressions."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def extract_host(url: Column | str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A to Z lower-cased; empty if there is none."""
    return lower_ascii(_extract_or_empty(url, "://([^/?#]*)"))


def extract_path(url: Column | str) -> Column:
    """What follows the host up to ``?`` or ``#``; empty if there is no ``://``."""
    return _extract_or_empty(url, "://[^/?#]*([^?#]*)")


def lower_ascii(text: Column | str) -> Column:
    """Lower-case A to Z and nothing else."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalise_url(url: Column | str) -> Column:
    """Name the resource behind a URL, leaving out scheme, default port and fragment; null if it has no host."""
    path = F.coalesce(F.nullif(extract_path(url), F.lit("")), F.lit("/"))
    host = F.nullif(F.regexp_replace(extract_host(url), ":(80|443)$", ""), F.lit(""))
    return F.concat(host, path, _extract_or_empty(url, r"://[^?#]*(\?[^#]+)?"))


def extract_alias_references(html: Column | str) -> Column:
    """List the targets of a page's canonical links and refresh redirects, as written.

    Only the head counts, without its comments and scripts, since anyone may plant a tag in a body.
    """
    markup = F.regexp_replace(
        _extract_or_empty(html, r"(?is)^(.*?)(?:</head\b|<body\b|\z)"),
        r"(?is)<!--.*?(?:-->|\z)",
        "",
    )
    markup = F.regexp_replace(markup, r"(?is)<script\b.*?(?:</script|\z)", "")

    def target(tag: Column) -> Column:
        canonical = F.lower(tag).startswith("<link") & _extract_attribute(
            tag, "rel"
        ).rlike(r"(?i)(^|\s)canonical(\s|$)")
        redirect = _extract_or_empty(
            _extract_attribute(tag, "content"),
            r"""(?i)^[\d.\s]*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]*)""",
        )
        found = F.when(canonical, _extract_attribute(tag, "href")).when(
            F.lower(_extract_attribute(tag, "http-equiv")) == "refresh", redirect
        )
        return F.replace(F.trim(found), F.lit("&amp;"), F.lit("&"))

    tags = F.regexp_extract_all(
        markup, F.lit(r"(?i)<(?:link|meta)\s(?=[^<>]*(?:canonical|refresh))[^<>]*>"), 0
    )
    return F.filter(F.transform(tags, target), lambda reference: reference != "")


def resolve_url(base: Column, reference: Column) -> Column:
    """Make a reference absolute against the URL of its page; null for other schemes, such as ``mailto:``."""
    folder = F.coalesce(
        F.nullif(_extract_or_empty(extract_path(base), "(?s)^(.*/)"), F.lit("")),
        F.lit("/"),
    )
    path = F.concat(
        F.when(reference.startswith("/"), "").otherwise(folder),
        _extract_or_empty(reference, "^([^?#]*)"),
    )
    return (
        F.when(
            reference.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"),
            F.when(reference.rlike("^[^:]*://"), reference),
        )
        .when(
            reference.startswith("//"),
            F.concat(_extract_or_empty(base, "^([^:]*:)"), reference),
        )
        .when(reference.startswith("#"), base)
        .when(
            reference.startswith("?"),
            F.concat(_extract_or_empty(base, "^([^?#]*)"), reference),
        )
        .otherwise(
            F.concat(
                _extract_or_empty(base, "^(.*?://[^/?#]*)"),
                _remove_dot_segments(path),
                _extract_or_empty(reference, "(?s)([?#].*)"),
            )
        )
    )


def _remove_dot_segments(path: Column) -> Column:
    def step(kept: Column, segment: Column) -> Column:
        parent = F.slice(kept, 1, F.greatest(F.size(kept) - 1, F.lit(1)))
        return (
            F.when(segment == ".", kept)
            .when(segment == "..", parent)
            .otherwise(F.array_append(kept, segment))
        )

    segments = F.split(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), "/")
    return F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), step), "/"
    )


def _extract_attribute(tag: Column, name: str) -> Column:
    return F.btrim(
        _extract_or_empty(tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|[^\s>]*)"""),
        F.lit("\"' "),
    )


def _extract_or_empty(text: Column | str, pattern: str) -> Column:
    return F.coalesce(F.regexp_extract(text, pattern, 1), F.lit(""))
