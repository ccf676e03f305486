"""Reading extracts and tables: quoted multi-line CSV notes, declared schemas."""

import gzip

from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from bedside.sources.schemas import ADULT_NOTES
from bedside.sources.tables import read_extract


def test_quoted_multiline_note_is_one_record(spark, tmp_path):
    # Made-up note text for the test: a quoted cell with a line break and a doubled quote.
    body = 'icustay_id,train,mort_icu,chartext\n1,1,0,"Pt stable.\nSays ""fine"" today"\n2,0,1,plain text\n'
    path = tmp_path / "adult_notes.gz"
    with gzip.open(path, "wt", encoding="utf-8") as fh:
        fh.write(body)
    rows = read_extract(spark, str(path), ADULT_NOTES, multiline=True, partitions=4).orderBy("icustay_id").collect()
    assert len(rows) == 2
    assert rows[0].chartext == 'Pt stable.\nSays "fine" today' and rows[1].mort_icu == 1


def test_nan_becomes_null_on_entry(spark, tmp_path):
    schema = StructType([StructField("k", LongType()), StructField("v", DoubleType())])
    path2 = tmp_path / "y.csv"
    path2.write_text("k,v\n1,NaN\n2,3.5\n")
    got = sorted((r.k, r.v) for r in read_extract(spark, str(path2), schema).collect())
    assert got == [(1, None), (2, 3.5)]
