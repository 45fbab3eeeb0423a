"""CSV round trips: declared-schema CSV reads and the per-product writer."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from harvestcast.plans import pages
from harvestcast.sources.tables import CSV_TIMESTAMP, SCHEMAS, read_csv_table, read_table


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("name", ["products", "market_sites", "trade_quotes"])
def test_csv_copy_reads_back_exactly(spark, sf0001, tmp_out, name):
    table = read_table(spark, sf0001, name)
    (table.write.mode("overwrite").option("header", True)
     .option("timestampFormat", CSV_TIMESTAMP).csv(f"{tmp_out}/{name}"))
    back = read_csv_table(spark, f"{tmp_out}/{name}", name)
    assert back.schema == SCHEMAS[name]
    assert same_rows(table, back)


def test_csv_junk_is_null_or_fails_when_strict(spark, tmp_out):
    path = os.path.join(tmp_out, "products.csv")
    with open(path, "w") as fh:
        fh.write("product_id,commodity,classification,unit\n1,Beans,Rosecoco,Kg\nx,Maize,,Kg\n")
    rows = read_csv_table(spark, path, "products").orderBy("commodity").collect()
    assert [(r["product_id"], r["commodity"]) for r in rows] == [(1, "Beans"), (None, "Maize")]
    with pytest.raises(Exception):
        read_csv_table(spark, path, "products", strict=True).collect()


def test_write_by_product_gives_one_folder_per_product(spark, tmp_out):
    day = dt.date(2024, 3, 4)
    at = dt.datetime(2024, 3, 4, 8, 1, 15, 271123)
    rows = ([(2, "Beans", "Nairobi", day, float(i), at) for i in range(50)]
            + [(7, "Maize", "Kisumu", day, 31.5, at), (7, "Maize", "Kisumu", day, 31.5, at),
               (9, None, None, None, None, None)])
    df = spark.createDataFrame(rows, "product_id int, commodity string, county string, "
                                     "obs_date date, price_kg double, fetched_at timestamp")
    out = f"{tmp_out}/by_product"
    pages.write_by_product(df, out)
    folders = sorted(n for n in os.listdir(out) if n.startswith("product_id="))
    assert folders == ["product_id=2", "product_id=7", "product_id=9"]
    back = (spark.read.option("header", True)
            .schema("commodity string, county string, obs_date date, price_kg double, "
                    "fetched_at timestamp, product_id int").csv(out))
    assert same_rows(df, back.select(*df.columns))
