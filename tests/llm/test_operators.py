"""Each corpus operator against a plain reading of its rules, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillcast.llm import bpe, jobs, mixing, near_duplicates, privacy, quality_rules, repeated_lines, sharding
from tillcast.llm import vector_neighbours as vectors
from tillcast.llm.components import components
from tillcast.llm.repeated_passages import without_repeated_passages
from tillcast.llm.toxicity import Lexicon, toxicity

SCHEMA = "doc_id long, text string, source string, shard string, size string, note string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sentence(draw: random.Random, words: int) -> str:
    """Invented words, made up for the test."""
    return " ".join("".join(draw.choices("abdegiklmnorst", k=draw.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    draw = random.Random(5)
    passage = sentence(draw, 120)
    base = sentence(draw, 300)
    found: dict[int, str | None] = {0: None, 1: "", 2: " \n\t ", 3: "one", 4: "é漢字 😀\r\n<|endoftext|> don't", 5: "a" * 3000}
    for i in range(6, 50):
        found[i] = "\n".join(sentence(draw, draw.randint(1, 60)) for _ in range(draw.randint(1, 5)))
    for i in range(50, 58):
        words = base.split(" ")
        for _ in range(i - 50):
            words[draw.randrange(300)] = sentence(draw, 1)
        found[i] = " ".join(words)
    for i in range(58, 64):
        found[i] = f"{sentence(draw, 30)}\n{passage}\n{sentence(draw, 40)}"
    found |= {64: found[10], 65: found[10], 66: found[50]}
    found[67] = "mail ann@mail.example.org or +1 (555) 010-7788, host 10.0.0.7, not 10.0.0.700; card 4111 1111 1111 1111."
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "x", "y", None) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_tokens_equal_the_tokenizer_and_decode_back(docs, texts, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY)
    definition, known = bpe.read_definition(path), Tokenizer.from_file(path)
    rows = bpe.with_decoded_text(bpe.with_token_ids(docs, definition), definition).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        assert row["token_ids"] == known.encode(text, add_special_tokens=False).ids
        assert row["decoded"] == text
    assert bpe.with_token_ids(empty, definition).count() == 0


def test_merges_are_exact_on_random_pieces():
    path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY)
    codec, known = bpe.ByteBpe(bpe.read_definition(path)), Tokenizer.from_file(path)
    draw = random.Random(3)
    for _ in range(3000):
        text = "".join(draw.choices("aaaehlnost's  \n\t12é漢\u0085\x1c.-=", k=draw.randint(0, 30)))
        assert codec.encode(text) == known.encode(text, add_special_tokens=False).ids, repr(text)


def test_shards_have_gapless_slots_and_grow_without_other_moves(docs, texts, empty):
    rows = sharding.write_shards(docs, shards=5, bucket_bytes=9000).collect()
    assert sorted((r["doc_id"], r["text"]) for r in rows if r["text"]) == sorted((i, t) for i, t in texts.items() if t)
    for shard in range(5):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    again = sharding.write_shards(docs.repartition(7), shards=5, bucket_bytes=9000).collect()
    assert {(r["doc_id"], r["slot"]) for r in rows} == {(r["doc_id"], r["slot"]) for r in again}
    grown = docs.select(*(sharding.shard_of(F.col("doc_id"), n).alias(f"s{n}") for n in (5, 6))).collect()
    assert all(r["s6"] in (r["s5"], 5) for r in grown)
    assert sharding.write_shards(empty).count() == 0


def test_mix_meets_targets(docs, texts, empty):
    rows = mixing.mix_sources(docs).collect()
    sizes: Counter = Counter()
    taken: Counter = Counter()
    targets = {}
    for r in rows:
        assert r["size"] == len(WORD.findall(texts[r["doc_id"]] or ""))
        assert 0 <= r["taken"] <= 2 * r["size"]
        source = None if r["doc_id"] % 7 == 0 else f"s{r['doc_id'] % 3}"
        sizes[source] += r["size"]
        taken[source] += r["taken"]
        targets[source] = r["target"]
    # Fill by weight, and share what a full source cannot take among the others.
    weights = dict(zip(["s0", "s1", "s2", None], (3, 1, 2, 3), strict=True))
    left, open_sources, expected = 1.5 * sum(sizes.values()), set(weights), {}
    while open_sources:
        unit = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if unit * weights[s] > 2 * sizes[s]}
        expected |= {s: 2 * sizes[s] if s in full else unit * weights[s] for s in full or open_sources}
        left -= sum(2 * sizes[s] for s in full)
        open_sources = open_sources - full if full else set()
    for source, target in expected.items():
        assert targets[source] == pytest.approx(target)
        assert abs(taken[source] - target) <= 1
    assert mixing.mix_sources(empty).count() == 0
    assert mixing.mixed_documents(docs).columns == docs.columns
    for r in rows:
        part = r["taken"] > r["passes"] * r["size"]
        assert len(r["shards"]) == (r["passes"] + part if r["taken"] else 0)
        assert all(0 <= shard < mixing.SHARDS for shard in r["shards"])
    assert {shard for r in rows for shard in r["shards"]} == set(range(mixing.SHARDS))


def test_quotas_decide_the_mix(docs, monkeypatch):
    def words(rows):
        taken: Counter = Counter()
        for r in rows:
            taken[r["source"]] += r["taken"]
        return taken

    before = words(mixing.mix_sources(docs).collect())
    dealt = mixing.block_quotas

    def changed(targets):
        """Half of the blocks of one source, all of them in shard 3."""
        half = F.when(F.col("_source") == "=s0", F.col("blocks") / 2).otherwise(F.col("blocks")).cast("long")
        shard = F.when(F.col("_source") == "=s0", 3).otherwise(F.col("shard")).cast("long")
        return dealt(targets).select("_source", shard.alias("shard"), half.alias("blocks"))

    monkeypatch.setattr(mixing, "block_quotas", changed)
    rows = mixing.mix_sources(docs).collect()
    after = words(rows)
    assert abs(2 * after["s0"] - before["s0"]) <= 4 and before["s0"] > 100
    assert all(after[s] == before[s] for s in before if s != "s0")
    assert {shard for r in rows if r["source"] == "s0" for shard in r["shards"]} == {3}


def test_quality_measures(docs, texts, empty):
    for row in quality_rules.with_measures(docs).collect():
        text = texts[row["doc_id"]] or ""
        words = WORD.findall(text)
        lines = [x for x in text.split("\n") if WORD.search(x)]
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = {j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
        assert row["n_words"] == len(words)
        assert row["word_chars"] == sum(map(len, words))
        assert row["n_symbols"] == sum(text.count(c) for c in "#*$%&|<>")
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_repeat_words"] == len(repeated)
    assert quality_rules.with_measures(empty).count() == 0


def test_rules_learn_what_separates_labels(spark):
    draw = random.Random(8)
    rows = [(i, sentence(draw, 40).replace(" ", "## " if i % 4 == 0 else " "), int(i % 4 != 0)) for i in range(240)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    judged = quality_rules.judged_documents(table.drop("quality"), table).join(table.select("doc_id", "quality"), "doc_id")
    assert judged.where("kept <> (quality = 1)").count() == 0
    unlabelled = quality_rules.judged_documents(table.drop("quality"), table.where("quality > 1"))
    assert unlabelled.where("kept = base_failed").count() == 0


def shingles(text: str | None, length: int) -> frozenset:
    words = WORD.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))
    if len(words) < length:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[i : i + length]) for i in range(len(words) - length + 1))


def smallest_reachable(ids: list[int], linked) -> dict[int, int]:
    group = {i: i for i in ids}
    for a in ids:
        for b in ids:
            if a < b and group[a] != group[b] and linked(a, b):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


def test_near_duplicates_equal_all_pairs(docs, texts, empty):
    sets = {i: shingles(t, 4) for i, t in texts.items()}
    expected = smallest_reachable(
        [*texts], lambda a, b: bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    )
    rows = near_duplicates.near_duplicate_groups(docs, words=4).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == expected
    assert {r["doc_id"]: r["n_shingles"] for r in rows} == {i: len(s) for i, s in sets.items()}
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 101)], "a long, b long")
    found = {r["id"]: r["component"] for r in components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_repeated_passages_equal_all_windows(docs, texts, empty):
    data = {i: (t or "").encode() for i, t in texts.items()}
    windows = Counter(b[i : i + 400] for b in data.values() for i in range(len(b) - 399))
    for row in without_repeated_passages(docs).collect():
        own = data[row["doc_id"]]
        gone = {j for i in range(len(own) - 399) if windows[own[i : i + 400]] > 1 for j in range(i, i + 400)}
        assert row["kept"] == bytes(b for i, b in enumerate(own) if i not in gone)
        assert row["n_removed"] == len(gone)
        assert row["n_spans"] == sum(1 for i in gone if i - 1 not in gone)
    assert without_repeated_passages(empty).count() == 0


def test_frequent_anchors_give_the_same_result(docs, monkeypatch):
    from tillcast.llm import repeated_passages

    expected = {r["doc_id"]: hashlib.md5(r["kept"]).digest() for r in without_repeated_passages(docs).collect()}
    monkeypatch.setattr(repeated_passages, "TOGETHER", 1)
    assert {r["doc_id"]: hashlib.md5(r["kept"]).digest() for r in without_repeated_passages(docs).collect()} == expected


def test_similar_lines_share_a_key_within_the_places_allowed():
    draw = random.Random(21)
    lines = []
    for size in [*range(4, 40), *range(4, 18), 63, 64, 100, 130] * 12:
        base = [f"w{draw.randrange(10**6)}" for _ in range(size)]
        other = [w for w in base if draw.random() > 0.08] + [f"v{draw.randrange(10**6)}" for _ in range(draw.randint(0, size // 9))]
        lines += [base, other]
    text = "\n".join(map(" ".join, lines)).encode()
    # With one weight for all words, only their hashes order the groups.
    for information in (np.zeros(1 << repeated_lines.TABLE_BITS, dtype=np.int32), np.arange(1 << repeated_lines.TABLE_BITS) % 97):
        described = repeated_lines.Lines(np.frombuffer(text, dtype=np.uint8), np.array([0, len(text)]))
        keys: dict[int, dict[int, int]] = {}
        for line, key, place in zip(*(x.tolist() for x in repeated_lines.list_keys(described, information)), strict=True):
            keys.setdefault(int(described.number[line]), {})[key] = place
        similar = 0
        for i in range(0, len(lines), 2):
            a, b = set(lines[i]), set(lines[i + 1])
            if a == b or 100 * len(a & b) < 80 * len(a | b) or min(len(lines[i]), len(lines[i + 1])) < repeated_lines.MIN_WORDS:
                continue
            similar += 1
            most = len(a) + len(b) - 2 * int(repeated_lines.least_overlap(np.int64(len(a)), np.int64(len(b))))
            assert any(max(keys[i][k], keys[i + 1][k]) <= most for k in keys[i].keys() & keys[i + 1].keys())
        assert similar > 200


@pytest.mark.parametrize("rows", [1, 2, 7, 1000])
def test_lists_of_one_word_set_are_left_out(rows):
    draw = random.Random(5)
    entries = sorted((draw.randrange(60), draw.randrange(3)) for _ in range(120))
    table = pa.table({"key": [k for k, _ in entries], "content": [c for _, c in entries], "place": [0] * len(entries)})
    found = [(r["key"], r["content"]) for b in repeated_lines.shared_lists(table.to_batches(rows)) for r in b.to_pylist()]
    sets = set(entries)
    assert found == sorted(e for e in sets if sum(k == e[0] for k, _ in sets) > 1)


@pytest.mark.parametrize("owners", [1, 50, 1 << 17])
def test_order_inside_owners_is_that_of_a_plain_sort(owners):
    draw = np.random.default_rng(owners)
    owner, values = np.sort(draw.integers(0, owners, 5000)), draw.integers(0, 2**63, 5000, dtype=np.uint64)
    assert repeated_lines.order_inside(owner, values).tolist() == np.lexsort((values, owner)).tolist()


def test_list_entries_travel_packed_and_come_back_whole():
    draw = np.random.default_rng(8)
    keys = draw.integers(0, 2**63, 9000, dtype=np.uint64) * np.uint64(2)
    keys = np.concatenate([keys, keys[:3000], keys[:500]])
    contents, places = draw.integers(-(2**63), 2**63 - 1, len(keys)), draw.integers(0, 40, len(keys))
    packs = [repeated_lines.packed([(keys[i::3], contents[i::3], places[i::3])]) for i in range(3)]
    # A key, a word set and a place take 13 bytes; rows of their own would take twice as many.
    assert sum(len(x) for batch in packs for x in batch["entries"].to_pylist()) == 13 * len(keys)
    batches = pa.Table.from_batches(packs).sort_by("pack").combine_chunks().to_batches(100)
    found = [(r["content"], r["place"]) for b in repeated_lines.unpacked(iter(batches)) for r in b.to_pylist()]
    # Keys that occur once are left out.
    again = np.isin(keys, keys[:3000])
    assert sorted(found) == sorted(zip(contents[again].tolist(), places[again].tolist(), strict=True))


def test_repeated_lines_equal_all_pairs(spark, texts, empty):
    draw = random.Random(2)
    base = [sentence(draw, n) for n in (5, 9, 14, 30, 60)]
    own = dict(texts)
    for i in range(100, 130):
        lines = [x.split(" ") for x in base]
        for line in lines:
            for _ in range(draw.randint(0, 1 + len(line) // 8)):
                line[draw.randrange(len(line))] = sentence(draw, 1)
        own[i] = "\n".join(map(" ".join, lines))
    # Long lines with few different words, and short ones.
    few = ["ho ho ho ho ho ho", "ab cd ef gh ab", "ab cd ef gh ij", "漢字" * 10, "all rights reserved"]
    own |= {i: "\n".join(draw.sample(few, 5)) for i in range(130, 134)}
    earlier: list[set[str]] = []
    expected = {}
    for i, text in sorted(own.items()):
        kept = []
        for line in (text or "").split("\n"):
            every = WORD.findall(line)
            words = set(every)
            long = len(every) >= repeated_lines.MIN_WORDS or len("".join(every).encode()) >= repeated_lines.MIN_BYTES
            if not (long and any(100 * len(words & e) >= 80 * len(words | e) for e in earlier)):
                kept.append(line)
            if long:
                earlier.append(words)
        expected[i] = None if text is None else "\n".join(kept)
    table = spark.createDataFrame([*own.items()], "doc_id long, text string")
    found = {r["doc_id"]: r["text"] for r in repeated_lines.without_repeated_lines(table).collect()}
    assert found == expected
    assert repeated_lines.without_repeated_lines(empty).count() == 0


def test_earlier_lines_stay_in_any_order_of_rows(spark):
    draw = random.Random(14)
    rows = []
    for i in range(40):
        words = sentence(draw, 12).split(" ")
        near = " ".join([*words[:11], "other"])
        # The set of words first read in document 200 + i has its first place in document i.
        rows += [(200 + i, " ".join(words)), (100 + i, near), (i, " ".join(words))]
    table = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    assert {r["doc_id"] for r in repeated_lines.repeated_lines(table).collect()} == {*range(100, 140), *range(200, 240)}
    shuffled = spark.createDataFrame(draw.sample(rows, len(rows)), "doc_id long, text string").repartition(5)
    assert {r["doc_id"] for r in repeated_lines.repeated_lines(shuffled).collect()} == {*range(100, 140), *range(200, 240)}


def test_long_lines_that_share_frequent_words_are_not_paired(spark, monkeypatch):
    pairs = []

    def watched(found, places, docs, verify=repeated_lines.verified):
        pairs.extend(found.select("later", "earlier").collect())
        return verify(found, places, docs)

    monkeypatch.setattr(repeated_lines, "verified", watched)
    draw = random.Random(33)
    frequent = sentence(draw, 260).split(" ")
    lines = [draw.sample(frequent, 150) for _ in range(200)]
    # One line is nearly repeated.
    lines.append([*lines[7][:145], "other"])
    table = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(lines)], "doc_id long, text string")
    assert [r["doc_id"] for r in repeated_lines.repeated_lines(table).collect()] == [200]
    assert len(pairs) == 1


def test_lines_of_one_template_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(repeated_lines, "TOGETHER", 40)
    largest = []

    def watched(deal):
        def dealt(*args):
            found = deal(*args)
            largest.append(found.groupBy("key").count().agg(F.max("count")).first()[0])
            return found

        return dealt

    for name in ("inside_parts", "across_parts"):
        monkeypatch.setattr(repeated_lines, name, watched(getattr(repeated_lines, name)))
    draw = random.Random(12)
    # Half of the lines differ in one word from the template, the others in enough words to be unlike it and each other.
    template = sentence(draw, 16).split(" ")
    lines = []
    for i in range(600):
        changed = draw.sample(range(2, 16), 1 if i % 2 else 4)
        lines.append(" ".join(f"{w}{i}" if j in changed else w for j, w in enumerate(template)))
    sets = [set(x.split(" ")) for x in lines]
    expected = {i for i, a in enumerate(sets) if any(100 * len(a & b) >= 80 * len(a | b) for b in sets[:i])}
    table = spark.createDataFrame([*enumerate(lines)], "doc_id long, text string")
    assert {r["doc_id"] for r in repeated_lines.repeated_lines(table).collect()} == expected
    # Parts are dealt by a hash, so some are larger than others.
    assert len(largest) == 3 and max(largest) < 4 * 40


def test_personal_data_is_found_and_replaced(docs, texts, empty):
    rows = {r["doc_id"]: r for r in privacy.personal_spans(docs).withColumn("clean", privacy.sanitised(F.col("text"), F.col("spans"))).collect()}
    spans = [(s["kind"], texts[67][s["start"] : s["end"]]) for s in rows[67]["spans"]]
    assert spans == [
        ("email", "ann@mail.example.org"),
        ("phone", "+1 (555) 010-7788"),
        ("ip", "10.0.0.7"),
        ("card", "4111 1111 1111 1111"),
    ]
    assert rows[67]["clean"] == "mail [EMAIL] or [PHONE], host [IP], not 10.0.0.700; card [CARD]."
    assert all(not r["spans"] for i, r in rows.items() if i != 67)
    assert privacy.personal_spans(empty).count() == 0


def test_terms_that_stand_by_one_value_are_marked(spark):
    draw = random.Random(4)
    # Names and addresses are made up for the test.
    rows = [(i, f"{sentence(draw, 20)} and zebulon wrote from zeb@mail.example.org today and {sentence(draw, 9)}") for i in range(5)]
    rows += [(i, f"{sentence(draw, 20)} and wrote from home today and {sentence(draw, 9)}") for i in range(5, 400)]
    found = privacy.personal_spans(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id < 5").collect()
    assert all({s["value"] for s in r["spans"]} == {"zebulon", "zeb@mail.example.org"} for r in found)


def test_revealing_terms_are_marked_wherever_they_stand(spark):
    draw = random.Random(15)
    # Names and addresses are made up for the test.
    rows = [(i, f"Zebulon's note: {sentence(draw, 40)} and write to zeb@mail.example.org today") for i in range(5)]
    rows += [(5, f"{sentence(draw, 9)} then (Zebulon) left, and zebulon came back")]
    rows += [(i, f"{sentence(draw, 20)} and then write today, note to mail left came back") for i in range(6, 400)]
    table = privacy.personal_spans(spark.createDataFrame(rows, "doc_id long, text string"))
    found = {r["doc_id"]: r for r in table.withColumn("clean", privacy.sanitised(F.col("text"), F.col("spans"))).collect()}
    assert all("ebulon" not in r["clean"] for r in found.values())
    assert [s["value"] for s in found[5]["spans"]] == ["zebulon", "zebulon"]
    assert not any(r["spans"] for i, r in found.items() if i > 5)


def test_linked_vectors_equal_all_pairs(spark):
    draw = np.random.default_rng(1)
    centres = draw.standard_normal((12, 32))
    table = [list(map(float, c + draw.standard_normal(32) * 0.12)) for c in centres for _ in range(8)]
    table += [[*table[0]], [x * 3 for x in table[1]]]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None, *table[0][1:]]]
    rows = [(i, v, "x") for i, v in enumerate(table + odd)]
    found = vectors.linked_vectors(spark.createDataFrame(rows, "id long, vector array<double>, component_id string")).collect()
    unit = np.array(table) / np.linalg.norm(table, axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    groups = smallest_reachable([*range(len(table))], lambda a, b: near[a, b])
    expected = {i: (int(near[i].sum()) - 1, groups[i]) for i in range(len(table))}
    expected |= {len(table) + i: (0, len(table) + i) for i in range(len(odd))}
    assert {r["id"]: (r["n_links"], r["component_id"]) for r in found} == expected


@pytest.mark.parametrize("points", [3, 4])
def test_pairs_at_the_threshold_are_found_in_cells_of_large_tables(spark, monkeypatch, points):
    monkeypatch.setattr(vectors, "lattice_points", lambda count: points)
    draw = np.random.default_rng(16)
    one, side = np.linalg.qr(draw.standard_normal((600, 32, 2)))[0].transpose(2, 0, 1)
    unit = np.concatenate([one, 0.9501 * one + np.sqrt(1 - 0.9501**2) * side])
    expected = {(int(a), int(b)) for a, b in np.argwhere(np.triu(unit @ unit.T >= 0.95, 1))}
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(unit)], "id long, vector array<double>")
    found = {(r["a"], r["b"]) for r in vectors.vector_links(table).collect()}
    assert len(expected) >= 600 and found <= expected
    assert len(expected - found) <= 3


def one_edit_apart(a: str, b: str) -> bool:
    letters = "abcdefghijklmnopqrstuvwxyz"
    cuts = [(a[:i], a[i:]) for i in range(len(a) + 1)]
    near = {x + y[1:] for x, y in cuts if y} | {x + c + y[n:] for x, y in cuts for c in letters for n in (0, 1)}
    return b in near


def test_misspelt_terms_are_those_one_edit_away():
    draw = random.Random(6)
    terms = ["nasty", "rotten", "dreadful"]
    lexicon = Lexicon(dict.fromkeys(terms, 1.0))
    for _ in range(3000):
        word = [*draw.choice(terms)]
        for _ in range(draw.randint(0, 2)):
            i = draw.randrange(len(word))
            word[i : i + draw.randint(0, 1)] = draw.choices("abenorsty", k=draw.randint(0, 2))
        text = "".join(word)
        if len(text) >= 4:
            assert (lexicon.match(text) is not None) == any(one_edit_apart(t, text) for t in terms), text


def test_toxicity_on_held_out_documents(spark):
    draw = random.Random(9)
    # Stand-ins for abusive words, made up for the test.
    bad = ["grumbolt", "snarkwit", "foulmire"]
    rows = []
    for i in range(500):
        words = sentence(draw, 40).split(" ")
        if i % 5 == 0:
            words[10:10] = draw.choices(bad, k=3)
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    rows += [(1000, None, None), (1001, "", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity(table.drop("toxic"), table.select("doc_id", "toxic")).join(table, "doc_id").collect()
    held_out = [r for r in scored if r["held_out"] and r["toxic"] is not None]
    assert len(scored) == len(rows) and len(held_out) > 50
    assert all((r["score"] >= 0.5) == (r["toxic"] == 1) for r in held_out)
    unlabelled = toxicity(table.drop("toxic"), table.select("doc_id", "toxic").where("toxic > 1"))
    assert unlabelled.where("score = 0").count() == len(rows)
