import logging
import shutil
from pathlib import Path

import pytest

from shelfcast.cli import main
from shelfcast.plans.catalog import get_all_queries
from shelfcast.sources.schemas import CALENDAR, PRODUCTS, SALES, SKU_DATE_KEY, STOCK
from shelfcast.sources.sinks import read_parquet
from shelfcast.sources.stored_tables import KeyedTable
from tests.compare import assert_same_rows, expected_table
from tests.rows import day, collect_sorted


def write_csv(path: Path, schema, lines) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([",".join(schema.columns), *lines]) + "\n")


@pytest.fixture
def shop(spark, tmp_path) -> Path:
    """Write four CSV extracts: tents sell 2 a day, pegs 1 a day, and stoves have not launched."""
    folder = tmp_path / "shop"
    rates = {"tent": 2, "peg": 1}
    sales = [
        f"{day(n)},{sku},{rate},,10,0"
        for n in range(1, 281)
        for sku, rate in rates.items()
    ]
    products = [
        f"tent,camping ,Tents,{day(1)},,100",
        f"peg,Camping,Pegs,{day(1)},1,2",
        f"stove,Camping,Stoves,{day(290)},5,9",
    ]
    write_csv(folder / "sales_daily.csv", SALES, sales)
    write_csv(folder / "sku_master.csv", PRODUCTS, products)
    write_csv(folder / "calendar.csv", CALENDAR, [f"{day(1)},1,1,Winter,1,"])
    snapshots = [f"{day(274)},tent,4,0,7,9", f"{day(274)},peg,142,0,7,9"]
    write_csv(folder / "inventory_snapshots.csv", STOCK, snapshots)
    return folder


@pytest.fixture
def folders(shop, output) -> list[str]:
    return ["--input", str(shop), "--output", output.path]


def test_load_command_ingests_and_merges_new_files(shop, folders, output):
    write_csv(
        shop / "sales" / "a.csv", SALES, [f"{day(n)},tent,9,9,1,0" for n in (280, 281)]
    )
    assert main(["load", *folders]) == 0
    merged = KeyedTable(output / SALES.name, SKU_DATE_KEY).read()
    assert collect_sorted(merged.filter("units_sold = 9"), "date", "origin") == [
        (day(281), "file")
    ]


def test_stream_command_processes_available_landing_files(
    awkward_dir, tmp_path, output
):
    source_dir = tmp_path / "landing" / STOCK.name
    source_dir.mkdir(parents=True)
    shutil.copy(Path(awkward_dir) / f"{STOCK.name}.parquet", source_dir)
    args = [
        "--input",
        awkward_dir,
        "--landing",
        str(source_dir.parent),
        "--output",
        output.path,
    ]
    assert main(["stream", "stock_position", *args]) == 0
    table = KeyedTable(output / "streams" / "stock_position" / "table", ["sku_id"])
    assert_same_rows(table.read(), expected_table("stream_stock_position", awkward_dir))


def test_missing_upstream_stage_logs_error(folders, caplog):
    with caplog.at_level(logging.ERROR):
        assert main(["run", *folders, "--stage", "forecast"]) == 1
    assert "run the prepare job first" in caplog.text


def test_queries_command_lists_all_queries_with_descriptions(capsys):
    assert main(["queries"]) == 0
    listing = capsys.readouterr().out
    assert all(f"  {name}: " in listing for name in get_all_queries())
