import glob
import math

from pyspark.sql import types as T

from claimwise.sources.csv_files import read_claims_csv, read_csv, write_csv

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("cat1", T.StringType()),
                       T.StructField("cont1", T.DoubleType())])


def test_round_trip_keeps_every_value(spark, scratch):
    # Made-up values covering spaces, quotes, commas, NaN, nulls and non-ASCII text.
    rows = [(1, " lead", 0.1), (2, "trail ", float("nan")), (3, 'say "hi", ok', None), (4, None, 1e-300),
            (5, "", 123456.789012), (6, "Überprüfung, daño", -0.0), (6, "Überprüfung, daño", -0.0)]
    df = spark.createDataFrame(rows, SCHEMA)
    path = f"{scratch}/out"
    write_csv(df, path)
    write_csv(df, path)
    back = read_csv(spark, path, SCHEMA).collect()

    def key(r):
        v = r[2]
        return (r[0], r[1] if r[1] is not None else "<null>", "nan" if v is not None and math.isnan(v) else repr(v))
    assert sorted(map(key, back)) == sorted(map(key, [tuple(r) for r in df.collect()]))
    assert len(back) == len(rows)


def test_single_file_option_writes_one_part_with_one_header(spark, scratch):
    df = spark.range(0, 100, numPartitions=5).selectExpr("id", "cast(id as string) as cat1", "id * 0.5 as cont1")
    path = f"{scratch}/one"
    write_csv(df, path, single_file=True)
    parts = glob.glob(f"{path}/part-*")
    assert len(parts) == 1
    with open(parts[0], encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "id,cat1,cont1" and len(lines) == 101


def test_claims_table_round_trip(spark, tiny):
    from pyspark.sql import functions as F

    from claimwise.plans import queries
    from claimwise.sources.tables import CAT_COLUMNS, CONT_COLUMNS, read_table

    def bag(df):
        out = []
        for r in df.collect():
            conts = tuple("nan" if (v is not None and v != v) else v for v in r.conts)
            out.append((r.id, tuple(r.cats), conts))
        return sorted(out, key=repr)

    source = read_table(spark, tiny, "claims_score").select(
        "id", F.array(*CAT_COLUMNS).alias("cats"), F.array(*CONT_COLUMNS).alias("conts"))
    assert bag(queries.csv_sink(spark, tiny)) == bag(source)


def test_line_breaks_and_control_characters_survive_over_several_parts(spark, scratch):
    # Made-up values with every kind of line break, also at the ends of a value.
    texts = ["a\nb", "a\rb", "a\r\nb", "\n", "\r", "end\r\n", "\u0000", '"\n"', ",\n,", None, ""]
    df = spark.createDataFrame([(i, t, float(i)) for i, t in enumerate(texts * 3)], SCHEMA).repartition(3)
    write_csv(df, f"{scratch}/breaks")
    assert len(glob.glob(f"{scratch}/breaks/part-*")) == 3
    back = {r.id: r.cat1 for r in read_csv(spark, f"{scratch}/breaks", SCHEMA).collect()}
    assert back == dict(enumerate(texts * 3))


def test_claims_from_csv_keep_categories_as_text(spark, scratch):
    with open(f"{scratch}/claims.csv", "w", encoding="utf-8") as out:
        out.write('id,cat1,cont1,loss\n1,01,0.5,100\n2,"",0.25,200\n3,,1,300\n')
    rows = read_claims_csv(spark, f"{scratch}/claims.csv").orderBy("id").collect()
    assert [tuple(r) for r in rows] == [(1, "01", 0.5, 100), (2, None, 0.25, 200), (3, None, 1.0, 300)]
