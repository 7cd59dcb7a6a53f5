"""String cleaning: person keys, repository keys, control characters and redaction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Junk editor aliases that never identify a project (compared lower-cased and trimmed).
JUNK_ALIASES = ("", "other", "<<last_project>>", "projects", ".wakatime", ".vscode")

# An email address inside free text: local part, '@', a dotted domain ending in two or more letters.
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
EMAIL_MASK = "[email hidden]"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trim_spaces(col) -> Column:
    """Strip leading and trailing U+0020 only; tabs and other blanks stay."""
    return F.btrim(_c(col), F.lit(" "))


def normalize_email(col) -> Column:
    """The person key used across sources.

    Trim spaces, lower-case, then drop a '+tag' from the local part. The result
    keeps the text after the first '@' up to any second '@'. Without '@' the
    text is cut at the first '+'. Dots stay. NULL stays NULL.
    """
    s = F.lower(trim_spaces(col))
    local = F.substring_index(s, "@", 1)
    domain = F.split_part(s, F.lit("@"), F.lit(2))
    return (F.when(s.isNull(), None)
            .when(F.instr(s, "@") > 0,
                  F.concat(F.substring_index(local, "+", 1), F.lit("@"), domain))
            .otherwise(F.substring_index(s, "+", 1)))


def blank_to_null(col) -> Column:
    c = _c(col)
    return F.when(F.length(F.btrim(c)) == 0, None).otherwise(c)


def alias_key(col) -> Column:
    """Editor project alias as matched against claims: lower-case, spaces trimmed."""
    return F.lower(trim_spaces(col))


def overlap_key(col, blank_is_null: bool = True) -> Column:
    """Repository overlap key: drop a final '.git', then trailing '/', then lower-case.

    The order matters: 'x.git/' keeps its '.git'. Blank text gives NULL unless
    ``blank_is_null`` is False; NULL gives NULL.
    """
    c = _c(col)
    k = F.lower(F.regexp_replace(F.regexp_replace(c, r"\.git$", ""), r"/+$", ""))
    if not blank_is_null:
        return k
    return F.when(c.isNull() | (F.length(F.btrim(c)) == 0), None).otherwise(k)


def repo_key(col, host: str = "github.example.com") -> Column:
    """Lower-case 'owner/repo' for URLs on the code host (scheme optional), else NULL."""
    c = F.lower(F.btrim(_c(col)))
    host_re = host.replace(".", r"\.")
    path = F.regexp_extract(c, rf"^(?:https?://)?{host_re}/([^?#]*)", 1)
    on_host = c.rlike(rf"^(?:https?://)?{host_re}(?:/|$)")
    segs = F.filter(F.split(path, "/"), lambda s: s != "")
    repo = F.regexp_replace(F.element_at(segs, 2), r"\.git$", "")
    return F.when(on_host & (F.size(segs) >= 2),
                  F.concat_ws("/", F.element_at(segs, 1), repo))


def is_repo_root(col, host: str = "github.example.com") -> Column:
    """True when the URL's path is exactly owner/repo (a trailing '/' allowed)."""
    c = F.lower(F.btrim(_c(col)))
    host_re = host.replace(".", r"\.")
    return F.coalesce(c.rlike(rf"^(?:https?://)?{host_re}/[^/?#]+/[^/?#]+/?$"), F.lit(False))


def scrub_controls(col) -> Column:
    """Cc characters become spaces, Cf characters go, whitespace runs collapse, ends trimmed."""
    s = F.regexp_replace(_c(col), r"\p{Cc}", " ")
    s = F.regexp_replace(s, r"\p{Cf}", "")
    s = F.regexp_replace(s, r"(?U)\s+", " ")
    return F.btrim(s, F.lit(" "))


def redact_emails(col) -> Column:
    """Replace every email address inside free text with a fixed mask."""
    return F.regexp_replace(_c(col), EMAIL_PATTERN, EMAIL_MASK)


def lower_camel(col) -> Column:
    """lowerCamelCase of a name split on non-alphanumeric characters.

    The first word is lower-cased; later words get an upper first letter and a
    lower rest. Letters outside ASCII count as alphanumeric.
    """
    words = F.filter(F.split(_c(col), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    cased = F.transform(
        words,
        lambda w, i: F.when(i == 0, F.lower(w)).otherwise(
            F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 30)))))
    return F.array_join(cased, "")


# Named character references turned back into text by the Markdown conversion.
HTML_ENTITIES = (("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"),
                 ("&apos;", "'"), ("&copy;", "©"), ("&middot;", "·"), ("&mdash;", "—"),
                 ("&ndash;", "–"), ("&hellip;", "…"), ("&amp;", "&"))


def html_to_markdown(col) -> Column:
    """Tidy Markdown text of an HTML page, built from regular-expression rewrites only.

    Head, script, style and comments go; links become [text](target);
    headings become '#' lines; list items become '- ' lines; paragraphs and
    line breaks become blank lines and newlines; other tags are dropped;
    common entities are decoded; invisible format characters are removed;
    runs of blank lines collapse and the text is trimmed.
    """
    s = _c(col)
    for pattern in (r"(?is)<head\b.*?</head>", r"(?is)<script\b.*?</script>", r"(?is)<style\b.*?</style>",
                    r"(?s)<!--.*?-->"):
        s = F.regexp_replace(s, pattern, "")
    s = F.regexp_replace(s, r"(?is)<a\b[^>]*?href\s*=\s*\"([^\"]*)\"[^>]*>(.*?)</a>", "[$2]($1)")
    s = F.regexp_replace(s, r"(?is)<a\b[^>]*?href\s*=\s*'([^']*)'[^>]*>(.*?)</a>", "[$2]($1)")
    for level in range(1, 7):
        s = F.regexp_replace(s, rf"(?is)<h{level}\b[^>]*>(.*?)</h{level}>", "\n\n" + "#" * level + " $1\n\n")
    s = F.regexp_replace(s, r"(?is)<li\b[^>]*>", "\n- ")
    s = F.regexp_replace(s, r"(?i)<br\s*/?>", "\n")
    s = F.regexp_replace(s, r"(?i)</?(p|div|article|section|footer|header|nav|ul|ol|table|tr)\b[^>]*>", "\n\n")
    s = F.regexp_replace(s, r"(?i)</t[dh]>", " ")
    s = F.regexp_replace(s, r"(?s)<[^>]+>", "")
    for entity, text in HTML_ENTITIES:
        s = F.regexp_replace(s, entity, text)
    s = F.regexp_replace(s, r"\p{Cf}", "")
    s = F.regexp_replace(s, r"[ \t]+\n", "\n")
    s = F.regexp_replace(s, r"\n[ \t]+", "\n")
    s = F.regexp_replace(s, r"\n{3,}", "\n\n")
    return F.regexp_replace(s, r"^\s+|\s+$", "")
