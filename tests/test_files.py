from tessera.sources.files import dump_csv, load_csv, read_csv, read_text, write_table, write_text


def test_csv_round_trip_with_quotes_and_nulls(spark, scratch):
    # made-up rows for the test, including a quoted comma and a NULL
    rows = [(1, 'Tom "T" & Jerry, Inc.', 2.5), (2, None, None)]
    df = spark.createDataFrame(rows, "id int, name string, score double")
    df.write.option("header", True).option("escape", '"').csv(f"{scratch}/csv")
    back = read_csv(spark, f"{scratch}/csv", df.schema)
    assert sorted(back.collect()) == sorted(df.collect())
    inferred = read_csv(spark, f"{scratch}/csv")
    assert dict(inferred.dtypes)["score"] == "double"


def test_table_and_text_round_trips(spark, scratch):
    df = spark.createDataFrame([(1, "héllo 😀"), (2, "")], "id int, text string")
    write_table(df, f"{scratch}/t", partition_by=["id"])
    write_table(df, f"{scratch}/t", partition_by=["id"])
    assert sorted(spark.read.parquet(f"{scratch}/t").select("id", "text").collect()) == sorted(df.collect())
    write_text(df, "text", f"{scratch}/txt")
    assert sorted(r.value for r in read_text(spark, f"{scratch}/txt").collect()) == ["", "héllo 😀"]


def test_texts_with_line_breaks_survive(spark, scratch):
    # Texts made up for the test.
    texts = ["a\nb", "a\r\nb\r", "\\n", "\\", "\\s\n", "\\N", "", None, ' "x", y ', "\t", "#", "\u2028", "'", '"']
    df = spark.createDataFrame([(k, t, None if k % 2 else k / 3) for k, t in enumerate(texts)], "id int, text string, number double")
    write_text(df, "text", f"{scratch}/txt")
    assert sorted(r.value for r in read_text(spark, f"{scratch}/txt").collect()) == sorted(t for t in texts if t is not None)
    dump_csv(df, f"{scratch}/csv")
    assert sorted(load_csv(spark, f"{scratch}/csv", df.schema).collect()) == sorted(df.collect())
