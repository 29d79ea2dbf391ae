"""Mixing keeps every row once and every source within one block of its share."""

from collections import Counter

from fieldaudit.llm.mixing import fair_slots, mixed


def test_every_prefix_is_less_than_one_block_off():
    for shares in ({"a": 1}, {"a": 1, "b": 1}, {"a": 500, "b": 300, "c": 199, "d": 1}, {f"s{i}": i * i % 37 + 1 for i in range(60)}):
        period, slots = sum(shares.values()), fair_slots(shares)
        assert sorted(s for own in slots.values() for s in own) == list(range(period))
        for name, own in slots.items():
            for k, slot in enumerate(own):  # before and after the slot, the source is less than one block from its share
                assert abs(k * period - slot * shares[name]) < period and abs((k + 1) * period - (slot + 1) * shares[name]) < period


def test_all_blocks_are_placed_once():
    blocks, shares = {"a": 40, "b": 3, "c": 17, "d": 0}, {"a": 2, "b": 5, "c": 1, "d": 4}
    slots = fair_slots(shares, blocks)
    assert {name: len(own) for name, own in slots.items()} == blocks
    assert sorted(s for own in slots.values() for s in own) == list(range(60))


def test_every_source_of_many_keeps_its_share(spark):
    docs = spark.range(3000).selectExpr("id doc_id", "case when id < 1500 then concat('s', id % 300) when id < 2400 then 'big' else concat('t', id % 60) end source")
    got = mixed(docs, block_docs=1, bucket_docs=50).orderBy("mix_slot").collect()
    assert [r.mix_slot for r in got] == list(range(3000)) and {r.mix_source for r in got} == {r.source for r in got}
    sizes = Counter(r.source for r in got)
    total, seen = sum(n ** 0.5 for n in sizes.values()), Counter()
    until = int(min(n ** 0.5 for n in sizes.values()) * total)  # here the first sources run out
    for slot, r in enumerate(got[:until], 1):
        seen[r.source] += 1
        assert all(abs(seen[name] - slot * n ** 0.5 / total) < 1 + 1e-6 for name, n in sizes.items())


def test_all_rows_stay_and_sources_interleave(spark):
    rows = [(i, "big" if i % 3 else "small", f"t{i}", 5) for i in range(900)] + [(None, None, None, None), (7, "big", "t7", 5), (901, "rare", None, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, mix_slot int")
    for weights in (None, {"big": 0.25, "small": 0.75}):
        got = mixed(docs, weights, block_docs=4, bucket_docs=50).orderBy("mix_position").collect()
        assert sorted((str(r.doc_id), str(r.source), str(r.text)) for r in got) == sorted((str(r[0]), str(r[1]), str(r[2])) for r in rows)
        assert len({r.mix_position for r in got}) == len(rows)
        assert all(len({r.mix_source for r in got if r.mix_slot == s}) == 1 for s in range(20))
    big = sum(r.source == "big" for r in got[:80])
    assert abs(big - 20) <= 8


def test_empty_table(spark):
    assert mixed(spark.createDataFrame([], "doc_id long, source string")).count() == 0


def test_columns_with_clashing_names_stay(spark):
    docs = spark.range(40).selectExpr("id doc_id", "'a' source", "id mix_bucket", "-id mix_row", "id count", "id row")
    got = mixed(docs, block_docs=4)
    assert got.columns == [*docs.columns, "mix_source", "mix_block", "mix_slot", "mix_position"]
    assert sorted(got.select(docs.columns).collect()) == sorted(docs.collect())
    assert sorted(r.mix_position for r in got.collect()) == list(range(40))


def test_long_mix_keeps_to_unrounded_weights():
    blocks = {"third": 20_000} | {f"s{i}": 2105 for i in range(19)}
    weights = {name: n ** 0.5 for name, n in blocks.items()}
    total, slots = sum(weights.values()), fair_slots(weights, blocks)
    until = min(n / weights[name] for name, n in blocks.items()) * total  # here the first sources run out
    assert until > 20_000
    for name, own in slots.items():
        for k, slot in enumerate(own):
            if slot < until - 1:
                assert abs(k - slot * weights[name] / total) < 1 + 1e-6 and abs(k + 1 - (slot + 1) * weights[name] / total) < 1 + 1e-6


def test_a_short_schedule_takes_larger_blocks(spark):
    docs = spark.range(3000).selectExpr("id doc_id", "case when id < 2000 then 'big' else 'small' end source")
    got = mixed(docs, schedule_blocks=30, bucket_docs=50).orderBy("mix_position").collect()
    assert len({r.mix_position for r in got}) == 3000 and len({r.mix_slot for r in got}) == 30
    assert max(Counter(r.mix_slot for r in got).values()) == 100
