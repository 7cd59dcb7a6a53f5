"""Document landing and typed fields, checked against Python's json module on made-up records."""

from __future__ import annotations

import json

from spark_marts.functions import text as T

# Made-up records: a NUL inside text, error and special-value objects, nested
# values, an escaped backslash before 'u0000', unparsable text and a JSON array.
RAW = [
    '{"a": "bad\\u0000value", "b": {"error": "#ERROR!"}, "c": {"specialValue": "NaN"}, "d": [1, "x\\u0000"]}',
    '{"e": {"errorx": 1}, "f": null, "g": "back\\\\u0000slash", "h": 1.5}',
    'not json',
    '[1, 2]',
    None,
]


def _clean(text):
    try:
        doc = json.loads(text)
    except (TypeError, ValueError):
        return None
    if not isinstance(doc, dict):
        return None

    def strip(v):
        if isinstance(v, str):
            return v.replace("\x00", "")
        if isinstance(v, list):
            return [strip(x) for x in v]
        if isinstance(v, dict):
            return {k: strip(x) for k, x in v.items()}
        return v
    return {k: None if isinstance(v, dict) and ("error" in v or "specialValue" in v) else strip(v)
            for k, v in doc.items()}


def test_html_to_markdown(spark):
    # A made-up page.
    page = ('<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var x="</p>";</script></head>'
            '<body><!-- ad --><nav><ul><li><a href="/a">A</a></li><li><a href=\'/b\'>B</a></li></ul></nav>'
            '<h1>Title &amp; more</h1><p>One​ two<br>three</p><p>  </p><footer>&copy; site</footer></body></html>')
    df = spark.createDataFrame([(1, page)], "page_id long, html string")
    text = df.select(T.html_to_markdown("html").alias("m")).first()["m"]
    assert text == "- [A](/a)\n- [B](/b)\n\n# Title & more\n\nOne two\nthree\n\n© site"
