"""Loading export files one after the other gives what loading all at once gives."""

import pytest

from shipcast.operators import clean as C
from shipcast.operators import rollup as R
from shipcast.plans import loading

RAW = "actual_ship_date string, category string, whseid string, brand string, total_qty string, total_cbm string, source_file string"


@pytest.fixture(scope="module")
def raw(spark):
    # Made-up lines for the test: repeats in later files, one late line, odd spellings and a line that is dropped.
    lines = [("2023-05-01", "dry", "k1", "oak", "5", "1", "b_2023.csv"), ("2023-05-09", "dry", "k1", "oak", "7", "2", "b_2023.csv"),
             ("2023-05-01", " DRY", "K1", "oak", "5", "1.0", "a_2024.csv"), ("2023-05-02", "dry", "k1", "oak", "4", "1", "a_2024.csv"),
             ("2024-01-01", "dry", "k1", "elm", "3", "1", "a_2024.csv"), ("2024-01-01", "dry", "k1", "elm", "bad", "1", "a_2024.csv"),
             ("2023-05-09", "dry", "k1", "oak", "7", "2", "c_2025.csv")]
    return spark.createDataFrame(lines, RAW)


def rows(df):
    return sorted(tuple(map(str, r)) for r in df.collect())


@pytest.mark.parametrize("order", [["b_2023.csv", "a_2024.csv", "c_2025.csv"], ["c_2025.csv", "a_2024.csv", "b_2023.csv"]])
def test_any_order_of_files_gives_the_full_build(spark, raw, tmp_path, order):
    store = str(tmp_path)
    for name in order:
        loading.load_files(spark, raw.where(f"source_file = '{name}'"), store)
        assert loading.load_files(spark, raw.where(f"source_file = '{name}'"), store).count() == 0
    clean = C.clean_lines(raw)
    assert rows(loading.stored_table(spark, store, "lines").select(*clean.columns)) == rows(clean)
    panel = R.weekly_panel(clean)
    assert rows(loading.stored_table(spark, store, "panel").select(*panel.columns)) == rows(panel)
    assert rows(loading.loaded_files(spark, store)) == [("a_2024.csv",), ("b_2023.csv",), ("c_2025.csv",)]


def test_changes_of_one_load(spark, raw, tmp_path):
    store = str(tmp_path)
    loading.load_files(spark, raw.where("source_file = 'b_2023.csv'"), store)
    # Files already loaded may come along again.
    changes = loading.load_files(spark, raw.where("source_file < 'c'"), store).select(
        "week_start", "brand", "new_lines", "old_total_qty", "total_qty").orderBy("week_start").collect()
    assert [(str(r[0]), *r[1:]) for r in changes] == [("2023-05-01", "OAK", 1, 5.0, 9.0), ("2024-01-01", "ELM", 1, None, 3.0)]
    # A file with nothing but repeats changes no total, and is known from then on.
    assert loading.load_files(spark, raw, store).count() == 0
    assert loading.loaded_files(spark, store).count() == 3


def test_a_failed_load_leaves_the_store_as_it_was(spark, raw, tmp_path, monkeypatch):
    store = str(tmp_path)
    loading.load_files(spark, raw.where("source_file = 'b_2023.csv'"), store)
    before = rows(loading.stored_table(spark, store, "lines"))

    def broken(panel):
        raise ValueError("weekly contract broken")

    with monkeypatch.context() as patch:
        patch.setattr(loading.R, "validate_weekly", broken)
        with pytest.raises(ValueError, match="weekly contract broken"):
            loading.load_files(spark, raw, store)
    assert rows(loading.stored_table(spark, store, "lines")) == before and loading.loaded_files(spark, store).count() == 1
    assert loading.load_files(spark, raw, store).count() == 2


def test_the_first_load_groups_its_lines_once(spark, raw, tmp_path, monkeypatch):
    calls, group = [], C.one_line_per_key
    monkeypatch.setattr(C, "one_line_per_key", lambda *args: calls.append(args) or group(*args))
    assert loading.load_files(spark, raw.where("source_file = 'a_2024.csv'"), str(tmp_path)).count() == 2
    assert len(calls) == 1
    # The stored lines are compared with those of later files.
    assert loading.load_files(spark, raw.where("source_file = 'b_2023.csv'"), str(tmp_path)).count() == 1
    assert len(calls) == 3
