"""The streaming gate shuffles a pull's row data only when it needs deduplication."""

from random import Random

from flockroll.streaming.gate import gate_pulls
from tests.builders import NOON, read_published_rows, make_pull
from tests.costs import shuffle_files


def test_pull_without_duplicates_is_released_without_shuffling_row_data(
    spark, tables, output_dir, few_state_stores
):
    # Use random hex strings as names because they barely compress in shuffle files.
    names = [Random(seed).randbytes(1000).hex() for seed in range(300)]
    rows = make_pull(NOON, *({"full_name": name} for name in names))
    rows += 2 * make_pull(NOON, {"full_name": "Twice"}, unit_id=2)
    with shuffle_files(spark) as files:
        gate_pulls(spark, tables(roster_exports=rows), output_dir, drain=True)
    assert 0 < files.total() < sum(map(len, names)) / 10
    released = read_published_rows(spark, output_dir, "released_exports")
    assert sorted(row["full_name"] for row in released) == sorted([*names, "Twice"])
