"""Corpus operators on small made-up rows, against brute-force versions, and with odd rows."""

import base64
import hashlib
import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
import tiktoken

from quarry.llm import archives, byte_pairs, decontamination, language_model, languages, near_duplicates, repetition, sharding, toxicity, url_trust

LOREM = "the quick brown fox jumps over the lazy dog while seven wizards juggle boxes of liquid chalk near an old mill by the river".split()
#: Made-up documents: plain, repeated, near copies, null, empty, blank, without spaces, and very long.
TEXTS = [
    " ".join(LOREM), " ".join(LOREM), " ".join([*LOREM, "today"]), None, "", " \n\t ", "word", "x" * 3000, "a  b\n\nc été 漢字 12",
    " ".join(f"{w}{i}" for i in range(300) for w in LOREM), "same line here\nsame line here\nother\n", "Straße 'S we'll \x00 end ",
]
SPACES = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return (text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


@pytest.fixture(scope="module")
def docs(spark):
    """Also has columns named like results of the operators."""
    rows = [(i, text, "en", 1, True, "x") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words int, shard boolean, ids string").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_tokens_equal_tiktoken_and_decode_to_the_text(docs, empty, vocabulary):
    with open(vocabulary, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    expected = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    pairs = byte_pairs.BytePairs.read(vocabulary)
    for row in byte_pairs.decode(byte_pairs.encode(docs, pairs), pairs).collect():
        assert row.ids == expected.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()
    assert byte_pairs.decode(byte_pairs.encode(empty, pairs), pairs).count() == 0
    texts = {row.doc_id: row.text or "" for row in docs.collect()}
    for row in byte_pairs.digests(docs, pairs, keep=["doc_id"]).collect():
        ids = expected.encode_ordinary(texts[row.doc_id])
        assert row.n_tokens == len(ids) and row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()


def test_very_long_words_equal_tiktoken(vocabulary):
    """Runs that only the split pattern's own matches bound: letters, digits, one character, a script without spaces."""
    with open(vocabulary, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    expected = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    pairs, draw = byte_pairs.BytePairs.read(vocabulary), random.Random(7)
    alphabets = ["abcdefghijklmnopqrstuvwxyz", "0123456789", "a", "-", "=-#", "的一是不了人我在有他", "ab"]
    texts = ["".join(draw.choices(letters, k=100_000 + odd)) for letters in alphabets for odd in (0, 1)]
    for text, ids in zip(texts, pairs.encode(pa.array(texts)).to_pylist(), strict=True):
        assert ids == expected.encode_ordinary(text)


def test_slots_follow_the_key_for_any_slices(spark):
    rows = spark.range(3000).selectExpr("id as doc_id", "case when id % 3 = 0 then 'a very common text' else 'text ' || id % 700 end as text")
    whole, sliced = ({r.doc_id: (r.shard, r.slot) for r in sharding.shard(rows, shards=4, slice_rows=size).collect()} for size in (1_000_000, 50))
    assert len(whole) == 3000 and whole == sliced
    texts = {r.doc_id: r.text for r in rows.collect()}
    in_order = [texts[i] for i in sorted(whole, key=whole.get)]
    changes = sum(a != b for a, b in zip(in_order, in_order[1:]))
    assert changes == len(set(in_order)) - 1  # copies lie side by side


def test_shards_have_gapless_slots_and_even_bytes(spark, empty):
    rows = spark.range(4000).selectExpr("id as doc_id", "case when id % 3 = 0 then 'a very common text' when id % 50 = 1 then null else repeat('y', cast(id % 90 as int)) || id end as text")
    found = sharding.shard(rows, shards=8, slice_rows=100).collect()
    sizes = Counter()
    for row in found:
        assert row.size == len(row.text or "") + 1
        sizes[row.shard] += row.size
    for shard in range(8):
        slots = sorted(row.slot for row in found if row.shard == shard)
        assert slots == list(range(len(slots)))
        assert abs(sizes[shard] - sum(sizes.values()) / 8) < 0.05 * sum(sizes.values()) / 8
    assert sharding.shard(empty).count() == 0


@pytest.mark.parametrize("block_bytes", [1 << 20, 40])
def test_every_window_of_an_item_is_found(spark, docs, empty, block_bytes):
    items = spark.createDataFrame([(1, " ".join(LOREM[3:16])), (2, "Lazy, DOG"), (3, None), (None, "Straße"), (2, "Lazy, DOG"), (5, "mill")], "item_id long, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    found = decontamination.match_items(docs, items, block_bytes=block_bytes).collect()
    assert len(found) == len(TEXTS)
    for row in found:
        words, hit, ids = word.findall(lower(row.text)), set(), set()
        for item in items.collect():
            wanted = word.findall(lower(item.text))
            size = min(10, len(wanted))
            for i in range(len(words) - size + 1 if size else 0):
                if any(words[i : i + size] == wanted[j : j + size] for j in range(len(wanted) - size + 1)):
                    hit.update(range(i, i + size))
                    ids.add(str(item.item_id or ""))
        assert (row.n_words, row.n_hit, {m.item for m in row.matches}) == (len(words), len(hit), ids)
    kept = decontamination.remove_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert kept.count() == sum(not row.n_hit for row in found)
    assert decontamination.match_items(empty, items).count() == 0
    assert decontamination.match_items(docs, items.where("false")).where("n_hit > 0").count() == 0


def test_languages_of_held_out_texts(spark, empty):
    words = {"en": "the and with that from this which".split(), "de": "der und mit das von diese welche".split()}
    rows = [(i, " ".join(words[lang][(i * k) % 7] for k in range(1, 12)), lang) for i in range(200) for lang in words]
    data = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = languages.learn_languages(data.where("doc_id < 150"))
    found = languages.identify_languages(data.where("doc_id >= 150"), model).collect()
    assert sum(row.lang == row.lang_pred for row in found) > 0.95 * len(found)
    odd = spark.createDataFrame([(None,), ("",), ("12 ??",)], "text string")
    assert {(r.lang_pred, r.score) for r in languages.identify_languages(odd, model).collect()} == {("und", 0.0)}
    assert languages.learn_languages(empty).languages == []


def test_distrust_reaches_hosts_that_link_to_blocked_ones(spark):
    page = '<a href="https://bad.example/x">x</a>'  # made-up pages
    rows = [(1, "http://BAD.example/a?q", ""), (2, "http://friend.test/", page), (3, "http://other.test", None), (4, None, ""), (5, "no scheme", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    rules = spark.createDataFrame([("block", "example", "/"), ("allow", "bad.example", "/ok/")], "action string, rule_host string, rule_path string")
    found = {row.page_id: row for row in url_trust.judge_urls(pages, rules).collect()}
    assert (found[1].host, found[1].path, found[1].rule, found[1].verdict) == ("bad.example", "/a", "example/", "block")
    assert [found[i].verdict for i in (2, 3, 4, 5)] == ["block", "allow", "allow", "allow"]
    assert url_trust.judge_urls(pages.where("false"), rules).count() == 0


def test_trust_spreads_until_it_settles(spark):
    links = spark.range(30).selectExpr("'trust' as kind", "concat('h', id) as source", "concat('h', id + 1) as target", "1.0D as weight")
    seeds = spark.createDataFrame([("trust", "h0", 1.0)], "kind string, host string, rank double")
    found = {row.host: row.rank for row in url_trust.propagate(links, seeds).collect()}
    assert found == {f"h{i}": pytest.approx(0.15 * 0.85**i, abs=2e-4) for i in range(31)}


def test_repeated_parts_of_texts(docs, empty):
    for row in repetition.measure_repetition(docs).collect():
        words = SPACES.findall(row.text or "")
        windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in (row.text or "").split("\n") if SPACES.search(line)]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert row.n_dup_lines == len(lines) - len(set(lines))
    assert repetition.remove_repetitive(docs).columns == docs.columns
    assert repetition.measure_repetition(empty).count() == 0


@pytest.mark.parametrize("limit", [40, 16 << 20])
def test_base_scores_count_every_word(docs, empty, monkeypatch, limit):
    import math

    monkeypatch.setattr(language_model, "SLICE_BYTES", limit)
    monkeypatch.setattr(language_model, "PART_GRAMS", 20 if limit == 40 else 10_000_000)
    monkeypatch.setattr(language_model, "STRETCH", 3 if limit == 40 else 256)
    train = docs.where("doc_id <> 2")
    tokens = {i: [*SPACES.findall(lower(text)), None] for i, text in enumerate(TEXTS)}
    counts = Counter(token for i, found in tokens.items() if i != 2 for token in found)
    size = sum(counts.values())
    for row in language_model.score_texts(docs, train, keep=["doc_id"]).collect():
        own = tokens[row.doc_id]
        expected = sum(math.log10((counts[t] + 0.1) / (size + 0.1 * (len(counts) + 1))) for t in own)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(counts[t] > 0 for t in own), size)
        assert row.base_score == pytest.approx(expected)
        assert row.score < 0
    assert language_model.score_texts(empty, train).count() == 0
    assert language_model.score_texts(docs, empty).count() == len(TEXTS)


@pytest.mark.parametrize("limit", [40, 16 << 20])
def test_scores_use_every_ngram_that_occurs_twice(spark, monkeypatch, limit):
    """Against a direct evaluation; the made-up pairs and triples are far rarer than 1 / 500,000 of all tokens."""
    import math

    monkeypatch.setattr(language_model, "SLICE_BYTES", limit)
    monkeypatch.setattr(language_model, "PART_GRAMS", 20 if limit == 40 else 10_000_000)
    monkeypatch.setattr(language_model, "STRETCH", 3 if limit == 40 else 256)
    rare = ["blue cats sing loud", "blue cats sing low", "blue cats sing loud", "old cats sing", "blue dogs", "blue dogs"]
    train = spark.createDataFrame([(text,) for text in rare], "text string").union(spark.range(12).selectExpr("repeat('la ', 200000)"))
    tokens = [[*text.split(), None] for text in rare] + [["la"] * 200_000 + [None]] * 12
    counts = [Counter(tuple(own[i : i + n]) for own in tokens for i in range(len(own) - n + 1)) for n in (1, 2, 3)]
    size = sum(counts[0].values())
    learned = {gram: n for found in counts[1:] for gram, n in found.items() if n >= 2}

    def chance(gram):
        if len(gram) == 1:
            return (counts[0][gram] + 0.1) / (size + 0.1 * (len(counts[0]) + 1))
        seen = counts[len(gram) - 2][gram[:-1]]
        after = [n for g, n in learned.items() if len(g) == len(gram) and g[:-1] == gram[:-1]]
        return (learned.get(gram, 0) + (seen - sum(after) + 1) * chance(gram[1:])) / (seen + 1)

    texts = ["blue cats sing loud", "blue cats bark", "old dogs", "cats sing low low", "new", ""]
    for row in language_model.score_texts(spark.createDataFrame([(text,) for text in texts], "text string"), train).collect():
        own = [*row.text.split(), None]
        assert row.score == pytest.approx(sum(math.log10(chance(tuple(own[max(0, i - 2) : i + 1]))) for i in range(len(own))))


def test_archives_give_back_every_payload(spark, tmp_path):
    long = "<p>café</p>" * 200
    rows = [(1, "http://a.example/\r\nx", long), (2, "http://b.example", long), (3, None, "short"), (4, "u", "short"), (5, "u", None), (None, "u", long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archives.write_archives(pages, str(tmp_path / "archives"))
    found = {row.page_id: row for row in archives.read_archives(spark, str(tmp_path / "archives")).collect()}
    for page_id, _, html in rows:
        payload, row = (html or "").encode(), found[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert row.payload is None or bytes(row.payload) == payload
    assert [(found[i].record_type, found[i].refers_to) for i in (1, 2, 3, 4)] == [("revisit", 2), ("response", None), ("response", None), ("response", None)]


def test_near_duplicates_equal_all_pairs(spark, docs, empty):
    made = [(100 + i, " ".join([*LOREM * 3, *(f"w{i * k % 11}" for k in range(i % 9))])) for i in range(60)]  # edited copies
    rows = docs.select("doc_id", "text").union(spark.createDataFrame([*made, (None, "no id")], "doc_id long, text string"))
    sets = {}
    for doc_id, text in rows.collect():
        words = SPACES.findall(lower(text))
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    ids = sorted(i for i in sets if i is not None and sets[i])
    for _ in ids:
        for a in ids:
            for b in ids:
                if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in ids):
            break
    found = near_duplicates.near_duplicates(rows).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), root[i]) for i in sets}
    twice = near_duplicates.remove_near_duplicates(docs.union(docs))
    assert sorted(r.doc_id for r in twice.collect()) == sorted(i for i in range(len(TEXTS)) if root[i] == i)
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_a_common_phrase_links_no_documents(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PART", 24)
    phrase = " ".join(f"common{i}" for i in range(34))  # a fifth of the shingles of any two documents
    made = [(i, f"{phrase} " + " ".join(f"own{i}x{j}" for j in range(60))) for i in range(60)]
    made += [(100 + i, f"{made[0][1]} end{i}") for i in range(2)]  # near copies of the first
    found = near_duplicates.near_duplicates(spark.createDataFrame(made, "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: i if i < 100 else 0 for i, _ in made}
    sketch = near_duplicates._sketch(pa.array([text for _, text in made]))
    rows = [(i, p, s) for (i, _), p, s in zip(made, sketch[2].to_pylist(), sketch[3].to_pylist(), strict=True)]
    sets = spark.createDataFrame(rows, "id long, postings array<long>, signature binary")
    linked = {(r.u, r.v) for r in near_duplicates._candidates(sets).collect()}
    assert {i for pair in linked for i in pair} - {0} == {100, 101}


def test_toxic_passages(spark, docs, empty):
    assert toxicity.maximal_segments([0, 1, 50], [2.0, 1.0, 3.0], gap=0.1) == [(0, 1, 3.0), (50, 50, 3.0)]
    assert toxicity.maximal_segments([0, 3], [2.0, 3.0], gap=0.1) == [(0, 3, pytest.approx(4.8))]
    rows = [(i, " ".join(f"{(i * k) % 4999}" for k in range(200)) + (" grumblefish" if i % 5 == 0 else "")) for i in range(400)]  # one made-up insult
    data = spark.createDataFrame(rows, "doc_id long, text string")
    labels = data.selectExpr("doc_id", "cast(doc_id % 5 = 0 as int) as toxic").where("doc_id < 300")
    found = toxicity.score_toxicity(data, data, labels).collect()
    assert all((row.score >= 0.3) == (row.doc_id % 5 == 0) for row in found)
    assert toxicity.remove_toxic(docs, data, labels).count() == len(TEXTS)
    assert {row.score < 0.3 for row in toxicity.score_toxicity(docs, empty, labels.where("false")).collect()} == {True}


@pytest.mark.parametrize(("insult", "harmless"), [(" grumblefish", " grumbled"), ("的一是不蠢鱼了人", "的一是不在我了人"), ("กขคงปลาโง่", "กขคงจฉชซ")])
def test_toxic_words_count_whole(spark, insult, harmless):
    """Made-up insults that begin like harmless words, or stand inside a run without spaces."""
    rows = [(i, " ".join(f"{(i * k) % 4999}" for k in range(200)) + " " + (insult if i % 5 == 0 else harmless)) for i in range(400)]
    data = spark.createDataFrame(rows, "doc_id long, text string")
    labels = data.selectExpr("doc_id", "cast(doc_id % 5 = 0 as int) as toxic").where("doc_id < 300")
    assert all((row.score >= 0.3) == (row.doc_id % 5 == 0) for row in toxicity.score_toxicity(data, data, labels).collect())
