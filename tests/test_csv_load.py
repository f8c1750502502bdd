"""CSV loading: exact round trip, and refusal of a wrong header or an unparsable row."""

import pytest
from pyspark.sql.utils import AnalysisException

from cartwise.sources.csv_load import read_csv_export, write_csv_export
from cartwise.sources.tables import read_table


def _write(path, text):
    path.write_text(text)
    return str(path)


def test_round_trip_keeps_text(spark, data_root, tmp_path):
    products = read_table(spark, f"{data_root}/odd", "products")
    write_csv_export(products, str(tmp_path / "products"))
    back = read_csv_export(spark, str(tmp_path / "products"), "products")
    assert back.exceptAll(products).count() == 0 and products.exceptAll(back).count() == 0


def test_quoted_text_and_nulls(spark, tmp_path):
    # Made-up rows: a doubled quote with a comma, a tab, padding, and an empty (NULL) field.
    text = 'aisle_id,aisle\n1,"say ""hi"", then"\n2,"\tpadded  "\n3,\n'
    rows = read_csv_export(spark, _write(tmp_path / "a.csv", text), "aisles").orderBy("aisle_id").collect()
    assert [r.aisle for r in rows] == ['say "hi", then', "\tpadded  ", None]


def test_wrong_header_fails(spark, tmp_path):
    path = _write(tmp_path / "a.csv", "aisle,aisle_id\nx,1\n")
    with pytest.raises(Exception):
        read_csv_export(spark, path, "aisles").collect()


def test_unparsable_row_fails(spark, tmp_path):
    path = _write(tmp_path / "a.csv", "aisle_id,aisle\n1,ok\nseven,bad\n")
    with pytest.raises(Exception):
        read_csv_export(spark, path, "aisles").collect()


def test_missing_file_fails(spark, tmp_path):
    with pytest.raises(AnalysisException):
        read_csv_export(spark, str(tmp_path / "none.csv"), "aisles").collect()


def test_header_in_another_case_fails_in_any_file(spark, tmp_path):
    folder = tmp_path / "aisles"
    folder.mkdir()
    _write(folder / "a.csv", "aisle_id,aisle\n1,x\n")
    assert read_csv_export(spark, str(folder), "aisles").count() == 1
    _write(folder / "b.csv", "AISLE_ID,Aisle\n2,y\n")
    with pytest.raises(Exception, match="AISLE_ID"):
        read_csv_export(spark, str(folder), "aisles").collect()
    with pytest.raises(Exception, match="AISLE_ID"):
        read_csv_export(spark, str(folder), "aisles").count()


def test_empty_file_fails(spark, tmp_path):
    with pytest.raises(ValueError):
        read_csv_export(spark, _write(tmp_path / "a.csv", ""), "aisles")


def test_many_files_take_no_more_jobs(spark, tmp_path):
    def jobs(files):
        folder = tmp_path / str(files)
        folder.mkdir()
        for i in range(files):
            _write(folder / f"{i}.csv", f"aisle_id,aisle\n{i},x\n")
        spark.sparkContext.setJobGroup(str(files), "")
        assert read_csv_export(spark, str(folder), "aisles").count() == files
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(str(files)))

    assert jobs(30) == jobs(2)


def test_large_exports_are_split(spark, tmp_path):
    path = _write(tmp_path / "lines.csv", "order_id,product_id,add_to_cart_order,reordered\n" + "1,2,3,0\n" * 2_000_000)
    assert read_csv_export(spark, path, "order_products_prior").rdd.getNumPartitions() > 1
    header = "order_id,user_id,eval_set,order_number,order_dow,order_hour_of_day,days_since_prior_order\n"
    path = _write(tmp_path / "orders.csv", header + '1,2,"prior",3,4,5,\n' * 1_000_000)
    assert read_csv_export(spark, path, "user_orders").rdd.getNumPartitions() > 1


def test_a_line_break_in_an_order_fails(spark, tmp_path):
    header = "order_id,user_id,eval_set,order_number,order_dow,order_hour_of_day,days_since_prior_order\n"
    path = _write(tmp_path / "orders.csv", header + '1,2,"pri\nor",3,4,5,\n')
    with pytest.raises(Exception):
        read_csv_export(spark, path, "user_orders").collect()
