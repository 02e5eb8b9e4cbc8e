"""Parsing of raw service responses: JSON via VARIANT, XML, URLs, base64."""

from __future__ import annotations

import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def parse_json(body) -> Column:
    """VARIANT of the body, null when it is not valid JSON (truncated, HTML...)."""
    col = F.col(body) if isinstance(body, str) else body
    return F.try_parse_json(col)


def vget(v: Column, path: str, typ: str) -> Column:
    """Typed field of a VARIANT; null when missing or not convertible."""
    return F.try_variant_get(v, path, typ)


def kelvin_to_celsius(k: Column) -> Column:
    """Celsius at two decimals with halves rounded up: floor((k - 273.15)*100 + 0.5)/100."""
    return F.floor((k - F.lit(273.15)) * 100 + F.lit(0.5)) / 100


def is_web_url(url) -> Column:
    """Absolute http(s) URL with a non-empty host."""
    col = F.col(url) if isinstance(url, str) else url
    proto = F.try_parse_url(col, F.lit("PROTOCOL"))
    host = F.try_parse_url(col, F.lit("HOST"))
    return F.coalesce(F.lower(proto).isin("http", "https") & (F.length(host) > 0), F.lit(False))


ANNOTATION_TYPE = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("ok", T.BooleanType()),
    T.StructField("texts", T.ArrayType(T.StringType())),
])


def _annotation(body: str | None) -> dict:
    try:
        root = ET.fromstring(body)
    except ET.ParseError:
        return {"status": None, "ok": False, "texts": None}
    node = root if root.tag == "status" else root.find("status")
    status = None if node is None else "".join(node.itertext()).strip()
    ok = status == "OK"
    texts = ["".join(e.itertext()) for e in root.iter("text")] if ok else []
    return {"status": status, "ok": ok, "texts": texts}


@F.pandas_udf(ANNOTATION_TYPE)
def parse_annotation_xml(bodies: pd.Series) -> pd.DataFrame:
    """Status, OK flag and every <text> element's content of annotation XML.

    Well-formedness needs a real XML parser, which Spark's built-ins lack (its
    xpath functions fail the whole task on a malformed row), so this small
    helper uses the standard library per Arrow batch.
    """
    return pd.DataFrame([_annotation(b) for b in bodies], columns=["status", "ok", "texts"])


def decode_base64(col) -> Column:
    """Bytes of a base64 text, or null when it is not valid base64."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_binary(F.regexp_replace(c, r"\s", ""), F.lit("base64"))


def encode_base64(col) -> Column:
    """Base64 text of bytes on one line (no line breaks)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(F.base64(c), r"\s", "")
