"""Records delivered as text: good ones keep every value, malformed ones are set aside with their text."""

from pyspark.sql.types import StructType

from courtline.jobs.text_feeds import load_text_records


def test_good_and_malformed_records(spark, tmp_path):
    schema = StructType.fromDDL("name string, note string, shotValue int")
    # Made up for the test, some of it broken on purpose.
    rows = [
        ("json", "1", '{"name":"Ö, \\"x\\"","note":"","shotValue":2}'),
        ("json", "1", '{"name":"cut","no'),
        ("json", "1", '{"name":"a","note":null,"shotValue":"x"}'),
        ("csv", "1", '"Ö, ""x""","",2'),
        ("csv", "1", '"two\nlines ",,'),
        ("csv", "1", "cut"),
        ("csv", "1", "a,b,x"),
        ("csv", "1", None),
    ]
    found = load_text_records(spark.createDataFrame(rows, "format string, game_id string, record string"), schema, str(tmp_path / "out"))
    good = found.where("outcome = 'loaded'").select("format", "row.*").collect()
    assert sorted(map(tuple, good)) == [("csv", "two\nlines ", None, None), ("csv", 'Ö, "x"', "", 2), ("json", 'Ö, "x"', "", 2)]
    bad = {(r.format, r.raw_record) for r in found.where("outcome = 'quarantined'").collect()}
    assert bad == {(kind, text) for kind, _, text in [rows[1], rows[2], rows[5], rows[6], rows[7]]}
