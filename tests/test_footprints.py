"""Heat waves joined across cells, against a plain search over all event days."""

from collections import defaultdict

from canicula.operators.components import linked_groups
from canicula.plans import cube
from canicula.sources.tables import read_table
from tests.compare import rows_of, same_row, spark_rows


def test_long_chains_and_loops_are_one_group(spark):
    chain = [(n, n + 1) for n in range(10, 90)] + [(200, 201), (201, 202), (202, 200), (7, 7)]
    found = {(r.node, r.group) for r in linked_groups(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {(n, 10) for n in range(11, 91)} | {(201, 200), (202, 200)}


def test_no_links_give_no_groups(spark):
    assert linked_groups(spark.createDataFrame([], "a long, b long")).isEmpty()


def test_footprints_equal_a_plain_search(spark, sf001):
    places = {(r.axis, r.value): r.position for r in read_table(spark, sf001, "cube_axes").where("axis in ('lat', 'lon')").collect()}
    ring = 1 + max(p for (name, _), p in places.items() if name == "lon")
    days = {(r.member_id, r.time_list.date().toordinal(), places["lat", r.lat], places["lon", r.lon]): r
            for r in cube.cube_extremes(spark, sf001, p=0.9).collect()}
    left, expected = set(days), []
    while left:
        reached = [left.pop()]
        for m, d, y, x in reached:
            for near in ((m, d - 1, y, x), (m, d + 1, y, x), (m, d, y - 1, x), (m, d, y + 1, x), (m, d, y, (x - 1) % ring), (m, d, y, (x + 1) % ring)):
                if near in left:
                    left.remove(near)
                    reached.append(near)
        wave, on_date = [days[k] for k in reached], defaultdict(int)
        for r in wave:
            on_date[r.time_list.date()] += 1
        start = min((r.time_list.date(), r.lat, r.lon) for r in wave)
        values = [r.climate_index for r in wave]
        expected.append((wave[0].member_id, *start, max(on_date), len({(r.lat, r.lon) for r in wave}), len(wave),
                         max(on_date.values()), sum(values) / len(values), max(values)))
    columns, found = spark_rows(cube.heat_wave_footprints(spark, sf001))
    expected = rows_of(expected, columns)
    assert len(found) == len(expected) > 1
    assert all(same_row(a, b) for a, b in zip(found, expected))
