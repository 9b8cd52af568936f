import random
import zlib
from collections import Counter, defaultdict

import pytest

from baleyard.llm.flows import min_cost_flow, plan_transfers
from baleyard.llm.queries import balanced_shards
from baleyard.llm.sharding import Shards
from baleyard.operators.sequences import SLICE_ROWS_SETTING
from baleyard.session import session_settings
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    as_multiset,
    make_corpus_df,
    edge_case_rows,
    random_text,
)

ROWS = [(n, random_text(n, n % 30)) for n in range(3000)]


def get_shard_sizes(rows):
    """Return each shard's size in bytes, asserting that its slots are contiguous from zero."""
    slots, sizes = defaultdict(list), Counter()
    for row in rows:
        slots[row.shard].append(row.slot)
        sizes[row.shard] += (
            row["size"] if "size" in row else len((row.text or "").encode()) + 16
        )
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    return sizes


def test_min_cost_flow_reroutes_flow_to_lower_total_cost():
    arcs = {
        ("s", "a"): (1, 0),
        ("s", "b"): (1, 0),
        ("x", "t"): (1, 0),
        ("y", "t"): (1, 0),
    }
    arcs |= {
        ("a", "x"): (1, 1),
        ("a", "y"): (1, 2),
        ("b", "x"): (1, 2),
        ("b", "y"): (1, 9),
    }
    flow = min_cost_flow(arcs, "s", "t")
    assert [flow["a", "x"], flow["a", "y"], flow["b", "x"], flow["b", "y"]] == [
        0,
        1,
        1,
        0,
    ]


@pytest.mark.parametrize("seed", range(30))
def test_transfer_plan_minimizes_total_and_cross_zone_bytes(seed):
    rng = random.Random(seed)
    sizes = {
        shard: rng.randrange(100) for shard in rng.sample(range(12), rng.randint(1, 9))
    }
    capacities = [rng.randrange(100) for _ in range(rng.randint(1, 9))]
    capacities[0] += max(sum(sizes.values()) - sum(capacities), 0)
    zones = {shard: rng.choice("abc") for shard in range(12)}
    sent = Counter()
    received = Counter()
    excess = Counter(sizes)
    zone_excess = Counter()
    excess.subtract(dict(enumerate(capacities)))
    for shard, n_bytes in excess.items():
        zone_excess[zones[shard]] += n_bytes
    transfers = plan_transfers(sizes, capacities, zones)
    for source, target, n_bytes in transfers:
        sent[source] += n_bytes
        received[target] += n_bytes
    assert sent == +Counter(sizes) and all(
        received[shard] <= capacities[shard] for shard in received
    )
    assert (
        sum(n for source, target, n in transfers if source != target)
        == (+excess).total()
    )
    assert (
        sum(n for source, target, n in transfers if zones[source] != zones[target])
        == (+zone_excess).total()
    )


def test_rejects_insufficient_capacity():
    with pytest.raises(ValueError, match="don't fit"):
        plan_transfers({0: 10}, [4, 5])


def test_resharding_minimizes_data_movement_and_rewrites(spark, tmp_path):
    with session_settings(spark, {SLICE_ROWS_SETTING: "400"}):
        old_shards = Shards.of(make_corpus_df(spark, ROWS, 1, extra=[])).reshard(
            [1] * 4, str(tmp_path / "old shards")
        )
    before = {row.doc_id: row for row in old_shards.read().collect()}
    new_shards = Shards.open(spark, str(tmp_path / "old shards")).reshard(
        [2, 2, 2, 1, 1], str(tmp_path / "new")
    )
    after = new_shards.read().collect()
    sizes = get_shard_sizes(after)
    assert as_multiset(row[:2] for row in after) == as_multiset(ROWS)
    assert [sizes[n] for n in range(5)] == pytest.approx(
        [sizes.total() * n / 8 for n in (2, 2, 2, 1, 1)], abs=200
    )
    assert {
        (before[row.doc_id].shard, row.shard)
        for row in after
        if row != before[row.doc_id]
    } == {(3, 4)}
    assert {
        row.shard for row in new_shards.manifest.collect() if "/new/" in row.file
    } == {3, 4}
    assert as_multiset(old_shards.read().collect()) == as_multiset(before.values())


def test_merging_shards_reuses_existing_files_in_manifest(spark, tmp_path):
    make_corpus_df(spark, ROWS, 12, extra=[]).write.parquet(str(tmp_path / "table"))
    merged = Shards.of_table(spark, str(tmp_path / "table")).reshard(
        [1, 1], str(tmp_path / "merged")
    )
    sizes = get_shard_sizes(merged.read().collect())
    assert sizes == merged.sizes() and abs(sizes[0] - sizes[1]) < 200
    assert sum("/table/" in row.file for row in merged.manifest.collect()) >= 11


def test_resharding_preserves_edge_case_rows_and_extra_columns(spark):
    docs = make_corpus_df(spark, edge_case_rows())
    result = Shards.of(docs).reshard([1, 0, 1] * 10).read()
    assert result.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert as_multiset(result.drop("shard", "slot").collect()) == as_multiset(
        docs.drop("shard", "slot").collect()
    )
    assert all(shard % 3 != 1 for shard in get_shard_sizes(result.collect()))


def test_empty_input(spark):
    assert Shards.of(make_corpus_df(spark, [])).reshard([1, 1]).read().collect() == []


def test_report_assigns_all_documents_to_balanced_shards(spark, sample_dir, corpus_sql):
    rows = balanced_shards(spark, sample_dir).collect()
    texts = corpus_sql.sql(
        "SELECT doc_id, encode(coalesce(text, '')) FROM documents"
    ).fetchall()
    assert as_multiset(row[:3] for row in rows) == as_multiset(
        (n, len(text) + 16, zlib.crc32(text)) for n, text in texts
    )
    sizes = get_shard_sizes(rows)
    assert [sizes[n] for n in range(40)] == pytest.approx(
        [sizes.total() / 40] * 40, abs=max(r["size"] for r in rows)
    )
