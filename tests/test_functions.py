"""Scalar cleaning rules on small hand-built rows, odd values included."""

from pyspark.sql import functions as F

from tradestar.functions import cleaning as fx


def _one(spark, expr, *values, schema="a string"):
    df = spark.createDataFrame([v if isinstance(v, tuple) else (v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_strip_country_prefix(spark):
    vals = ["CN - CHINA", "cn - CHINA", " CN - CHINA", "ÑA - X", "\tCHINA  ", "AB - ", "   ", None, "A B - C"]
    got = _one(spark, fx.strip_country_prefix("a"), *vals)
    assert got == ["CHINA", "cn - CHINA", "CN - CHINA", "ÑA - X", "CHINA", "", "", None, "A B - C"]


def test_month_names_and_dates(spark):
    got = _one(spark, fx.month_name_to_number("a"), "ENERO", "DICIEMBRE", "enero", " MARZO", "SETIEMBRE", None)
    assert got == [1, 12, None, None, None, None]
    df = spark.createDataFrame([(2024, "FEBRERO"), (None, "ENERO"), (2024, "SETIEMBRE"), (2024, None)], "y long, m string")
    dates = [r[0] for r in df.select(fx.month_start_date("y", fx.month_name_to_number("m"))).collect()]
    assert [str(d) if d else None for d in dates] == ["2024-02-01", None, None, None]


def test_transport_rules_order_and_exactness(spark):
    rows = [
        (None, "AEROPUERTO GUARANI", "X", "Y"),
        (None, "CIUDAD DEL ESTE", "CHINA", "BRASIL"),
        (None, "CIUDAD DEL ESTE", "BR - BRASIL", "CHINA"),
        (None, "CIUDAD DEL ESTE ", "BRASIL", "BRASIL"),
        (None, "JOSE FALCON", None, None),
        ("BARCO", "JOSE FALCON", None, None),
        (None, None, "BRASIL", "BRASIL"),
    ]
    df = spark.createDataFrame(rows, "m string, o string, a string, b string")
    got = [r[0] for r in df.select(fx.impute_transport("m", "o", "a", "b")).collect()]
    assert got == ["AVION", "CAMION", None, None, "CAMION", "BARCO", None]


def test_brand_unit_and_tokens(spark):
    df = spark.createDataFrame([("acme", "x"), (None, "ñandú"), ("", "otra"), (None, None)], "i string, s string")
    assert [r[0] for r in df.select(fx.coalesce_brand("i", "s")).collect()] == ["ACME", "ÑANDÚ", "", None]
    assert _one(spark, fx.recode_unit("a"), "KG.BRUTO", "kg.bruto", None, "UNIDAD") == ["KILOGRAMO", "kg.bruto", None,
                                                                                       "UNIDAD"]
    assert _one(spark, fx.null_if_token("a"), "", "NA", " NA", "Null", " ", "n/a", "x") == [None, None, " NA", "Null",
                                                                                            " ", None, "x"]


def test_decimal_and_integer_parsing(spark):
    got = _one(spark, fx.parse_decimal_comma("a"), "12,5", "12.5", "-0,75", "+3", "1.234,5", "12,5,0", "S/D", "1e",
               ".5", None)
    assert [None if g is None else float(g) for g in got] == [12.5, 12.5, -0.75, 3.0, None, None, None, None, None,
                                                               None]
    assert _one(spark, fx.parse_integer("a"), "2024", "-1", "2024.0", "99999999999999999999", None) == [
        2024, -1, None, None, None]


def test_clean_header(spark):
    got = _one(spark, fx.clean_header("a"), " AÑO ", "PAIS PROCEDENCIA/DESTINO", "Desc. Capitulo", "MARCA - ITEM",
               "FOB $", "OPERACIÓN", "﻿OPERACION", "PAIS  ORIGEN", "ITEM.")
    assert got == ["año", "pais_procedenciadestino", "desc_capitulo", "marca_item", "fob_", "operación", "operacion",
                   "pais_origen", "item"]
    again = _one(spark, fx.clean_header("a"), *got)
    assert again == got


def test_period_labels(spark):
    df = spark.createDataFrame([("2024-01-01",), ("2023-09-01",)], "d string").select(F.col("d").cast("date"))
    y, m = fx.period_labels("d")
    assert [tuple(r) for r in df.select(y, m).collect()] == [("2024", "ENERO"), ("2023", "SEPTIEMBRE")]
