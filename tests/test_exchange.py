"""Round trips of the bulk TSV and manifest CSV formats with awkward values."""

from cadenza.schemas import SOURCE_SCHEMAS
from cadenza.sources import files


def test_bulk_tsv_round_trip(spark, scratch):
    # Made-up events holding tabs, newlines, backslashes, a literal \N and nulls.
    rows = [(1, 20240101000000, 5, "u\tser", "can\nción", "like", 3, True, False, None),
            (2, None, None, "a\\b", "\\N", None, None, None, None, False)]
    df = spark.createDataFrame(rows, SOURCE_SCHEMAS["interacciones"])
    path = f"{scratch}/tsv"
    files.write_bulk_tsv(df, path)
    back = sorted(files.read_bulk_tsv(spark, path, SOURCE_SCHEMAS["interacciones"]).collect())
    expected = sorted(df.collect())
    assert back[0]["id_usuario"] == "u ser"
    assert back[0]["id_cancion"] == "can\nción"
    assert back[1] == expected[1]
    lines = spark.read.text(path).collect()
    assert all(len(r["value"].split("\t")) == 10 for r in lines)


def test_manifest_csv_append(spark, scratch):
    rows = [(1, "outputs/a,b.mp3", ' "quoted" ', "ñandú "), (2, "outputs/x.wav", "", None)]
    df = spark.createDataFrame(rows, "fila bigint, ruta_s3 string, ruta_letra string, "
                                     "cognito_id string")
    path = f"{scratch}/manifest"
    files.append_manifest_csv(df, path)
    files.append_manifest_csv(df, path)
    back = files.read_manifest_csv(spark, path).collect()
    assert len(back) == 4
    first = [r for r in back if r["fila"] == 1][0]
    assert first["ruta_s3"] == "outputs/a,b.mp3" and first["ruta_letra"] == ' "quoted" '
    assert first["cognito_id"] == "ñandú "
    second = [r for r in back if r["fila"] == 2][0]
    assert second["ruta_letra"] is None and second["cognito_id"] is None
