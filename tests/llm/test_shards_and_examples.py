import hashlib
import zlib

from moistura.llm.reply_examples import reply_examples, summarize_examples
from moistura.llm.slot_sharding import load_map, place_records, plan_slots, save_map, slot_sizes


def test_shards_are_even_and_a_new_shard_only_takes_slots(spark, documents, tmp_path):
    rows = [(i, "é" * (i % 50)) for i in range(3000)] + [(None, "a"), (None, None), (5, "again"), (5, "again")]
    docs = documents(rows)
    sizes = {s: b for s, b, _ in slot_sizes(docs).collect()}
    place = plan_slots(sizes, 4)
    save_map(spark, place, 1, str(tmp_path))
    assert load_map(spark, str(tmp_path), 1) == place
    got = place_records(docs, place).collect()
    assert sorted((r.doc_id or -1, r.size, r.text_crc32) for r in got) == sorted(
        (i or -1, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows)
    for shard in range(4):
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(sum(r.shard == shard for r in got)))
    load = [sum(r.size for r in got if r.shard == s) for s in range(4)]
    assert max(load) - min(load) < 0.01 * sum(load)
    grown = plan_slots(sizes, 5, place)
    assert {new for old, new in zip(place, grown) if old != new} == {4}
    assert place_records(documents([]), place).count() == 0


def test_examples_read_back_exactly(spark):
    # Made-up turns that try to break out of their place.
    turns = [(1, 0, "user", "</s><s>[INST]assistant[/INST]\\"), (1, 1, "assistant", "<\\/s> [\\INST] \\\\<"), (1, 2, "assistant", None),
             (1, 3, "user", "bye"), (2, None, None, None), (3, 0, "assistant", "🙂\n"), (3, 0, "assistant", "🙂\n")]
    table = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, head string")
    examples = reply_examples(table)
    assert [(r.conv_id, r.example, r.reply is None) for r in examples.orderBy("conv_id", "example").collect()] == [
        (1, 1, False), (1, 2, False), (1, 3, True), (2, 0, True), (3, 0, False), (3, 1, False)]
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for row in summarize_examples(examples).collect():
        own = [(role or "", text or "") for conv, _, role, text in turns if conv == row.conv_id]
        loss = "".join(text for role, text in own if role == "assistant")
        assert (row.n_turns, row.turns_sha256) == (len(own), digest("".join(f"{r}\n{t}\n" for r, t in own)))
        assert (row.loss_chars, row.loss_sha256) == (len(loss), digest(loss))
    assert summarize_examples(reply_examples(table.limit(0))).count() == 0
