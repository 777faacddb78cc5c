from pyspark.sql import functions as F

from quarry.functions.text import client_name, hashtags, has_token, render_stripe, split_location, tokenize


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_five_tokenizers(spark):
    line = "Vias, jam R2 #x"
    assert _one(spark, tokenize("v", "whitespace"), line) == ["Vias,", "jam", "R2", "#x"]
    assert _one(spark, tokenize("v", "alnum"), line) == ["jam", "R2"]
    assert _one(spark, tokenize("v", "alnum_lower"), line) == ["jam", "r2"]
    assert _one(spark, tokenize("v", "alpha_lower"), line) == ["jam"]
    assert _one(spark, tokenize("v", "runs"), line) == ["uias", "iam", "r2", "x"]


def test_runs_split_on_accents_and_fold_only_ascii(spark):
    assert _one(spark, tokenize("v", "runs"), "CafÉ JUVENTA") == ["caf", "iuuenta"]


def test_split_location_first_and_last(spark):
    row = spark.createDataFrame([("<a.b 1> text > more",)], "v string").select(
        split_location("v").alias("f"), split_location("v", greedy=True).alias("g")
    ).first()
    assert (row["f"]["loc"], row["f"]["body"]) == ("a.b 1", " text > more")
    assert (row["g"]["loc"], row["g"]["body"]) == ("a.b 1> text ", " more")
    for bad in ["no tag", "<open only", ""]:
        r = _one(spark, split_location("v"), bad)
        assert r["loc"] is None and r["body"] is None


def test_client_name_examples(spark):
    rows = spark.createDataFrame([('<a href="u">App</a>',), ("web",), ("x>",), (None,)], "v string")
    got = [r[0] for r in rows.select(client_name("v")).collect()]
    assert got == ["App", "web", "x", None]


def test_hashtags_lower_and_once(spark):
    assert sorted(_one(spark, hashtags("v"), "#Go #go #a_1! x#B")) == ["#a_1", "#b", "#go"]


def test_has_token_whole_token_ascii_case(spark):
    df = spark.createDataFrame([("I love #LumenFest",), ("#lumenfest!",), ("#lumenfestival",)], "v string")
    assert [r[0] for r in df.select(has_token("v", "#lumenfest")).collect()] == [True, False, False]


def test_render_stripe_code_point_order(spark):
    df = spark.createDataFrame([({"b": 2, "B": 1, "a": 3},), ({},)], "m map<string,bigint>")
    assert [r[0] for r in df.select(render_stripe("m")).collect()] == ["<B , 1><a , 3><b , 2>", ""]
