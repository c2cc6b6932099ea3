import os
import tempfile

import pytest

from tablewright.operators.mutations import UnfilteredDeleteError
from tablewright.plans.population import oracle, table
from tablewright.sources.statistics_file import drop_unnamed, read_promoted
from tests.oracle import assert_same

JOBS = [
    ("population_search_page", table.population_search_page_job),
    ("population_delete_where", table.population_delete_where_job),
]


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_matches_sql(spark, folder, name, job):
    assert_same(job(spark, folder), folder, oracle(name))


def test_reload_replaces_all_rows_and_reports_their_number(spark, tmp_path):
    # A small made-up statistics file, then a shorter one.
    top = 'T02,Population and surface area,,,,,,\nRegion/Country/Area,,Year,Series,Value,Footnotes,Source,Unnamed: 7\n'
    lines = ['1,"Total,\nall countries",2010,Population,"6,956.8",,UN,0\n', "4,Afghanistan ,2015,Population,..,note,UN,1\n"]
    for n in (2, 1):
        path = tmp_path / f"{n}.csv"
        path.write_text(top + "".join(lines[:n]))
        stored = table.population_reload(spark, str(path), "reload_test")
        assert [r.id for r in stored.orderBy("id").collect()] == list(range(1, n + 1))
    assert tuple(stored.first()) == (1, "1", "Total,\nall countries", "2010", "Population", "6,956.8", "", "UN")
    assert stored.columns == list(table.COLUMNS)
    assert [r.records for r in spark.table("reload_test.loads").orderBy("loaded_at").collect()] == [2, 1]


def test_unfiltered_delete_refused(spark, folder):
    stored = table._stored(spark, folder)
    with pytest.raises(UnfilteredDeleteError):
        table.delete_matching(stored)
    everything = table.delete_matching(stored, delete_all=True).report.first()
    assert everything.remaining_count == 0
    only = table.delete_matching(stored, year="2015", delete_all=True).report.first()
    assert only.remaining_count > 0


def test_paging_bounds(spark, folder):
    stored = table._stored(spark, folder)
    with pytest.raises(ValueError):
        table.search_page(stored, limit=0)
    with pytest.raises(ValueError):
        table.search_page(stored, offset=-1)


def test_wildcards_in_search_text(spark):
    rows = spark.createDataFrame(
        [(1, "Alpha", "2020", "Population total"), (2, "alpha", "2020", "males"), (3, None, "2020", "x")],
        "id int, region_country_area string, year string, series string",
    )
    got = table.search_page(rows, region="a_p", year="2020").collect()
    assert [r.id for r in got] == [1, 2]
    assert [r.id for r in table.search_page(rows, series="pop%total").collect()] == [1]


def test_banner_file_promoted_header(spark):
    # A small made-up statistics file: banner, header with a blank second name, rows.
    text = (
        "T02,Population and surface area,,,,,,\n"
        "Region/Country/Area,,Year,Series,Value,Footnotes,Source,Unnamed: 7\n"
        '1,"Total, all countries",2010,Population,"6,956.8",,UN,\n'
        "4,Afghanistan,2015,Population,34.4,note,UN,\n"
    )
    folder = tempfile.mkdtemp(prefix="tablewright-popfile-")
    path = os.path.join(folder, "file.csv")
    with open(path, "w") as fh:
        fh.write(text)
    df = drop_unnamed(read_promoted(spark, path, {1: "Population, density and surface area"}))
    assert df.columns == [
        "Region/Country/Area", "Population, density and surface area", "Year", "Series", "Value", "Footnotes", "Source"
    ]
    rows = df.orderBy("Year").collect()
    assert len(rows) == 2
    assert rows[0]["Population, density and surface area"] == "Total, all countries"
    assert rows[0]["Value"] == "6,956.8" and rows[0]["Footnotes"] is None
