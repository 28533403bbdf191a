"""Corpus operators against brute-force versions, exact round trips and held-out accuracy on small made-up rows."""

from __future__ import annotations

import unicodedata
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tejido.llm import (chat, context_tree, mixing, packing, quality, scoring, simhash, spots, surrogates, token_files, vector_forest)
from tejido.llm.shared import connected_components
from tejido.llm.tokens import tokenizer_path
from tejido.sources.tables import scratch_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "the house of a green river and some old stones near the town with many quiet people in it".split()


def _text(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: null and empty texts, null ids, copies, a near copy, a very long text, white space only."""
    long = _text(1, 9000)
    rows = [(1, long), (2, long), (3, long.replace("town", "city", 1)), (4, None), (5, ""), (6, " \t\n"), (7, "one"),
            (8, "[INST] é ü </s>"), (None, _text(2, 50)), *[(10 + i, _text(10 + i, 40 + 7 * i)) for i in range(30)]]
    return spark.createDataFrame([(i, t, "en", f"s{(i or 0) % 4}" if i != 7 else None, len(t or "")) for i, t in rows], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def _ids(text: str | None, end: int) -> list[int]:
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    return [*library.encode(text or "", add_special_tokens=False).ids, end]


def test_bits_survive_packing():
    for bits in (1, 7, 8, 13, 16, 31):
        ids = np.random.default_rng(bits).integers(0, 1 << bits, 1003).astype("<u4")
        packed = token_files.pack(ids, bits)
        assert (token_files.unpack(packed, bits, 0, 1003) == ids).all()
        assert (token_files.unpack(packed, bits, 13, 500) == ids[13:513]).all()


def test_token_files_return_the_tokenizers_ids(spark, docs, empty):
    path = scratch_dir(spark, "test-tokens")
    token_files.write_token_files(docs, path, tokenizer_path("word_bpe_49k.json"), end_id=1)
    rows = token_files.read_token_files(spark, path).orderBy("start").collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    at = 0
    for row in rows:
        ids = _ids(texts[row.doc_id], 1)
        assert (row.start, row.n_tokens, list(np.frombuffer(row.ids, "<u4"))) == (at, len(ids), ids)
        at += len(ids)
    assert [r.doc_id for r in rows] == sorted(texts, key=lambda i: -1 if i is None else i)
    assert list(token_files.read_range(spark, path, at - 3, 3)) == ids[-3:]
    token_files.write_token_files(empty, f"{path}/none", tokenizer_path("word_bpe_49k.json"))
    assert token_files.read_token_files(spark, f"{path}/none").count() == 0


def test_every_id_is_packed_once(docs, empty):
    pieces = packing.pack(docs, tokenizer_path("word_bpe_49k.json"), end_id=2, size=256).toPandas()
    by_sequence = pieces.sort_values("offset").groupby("sequence_id")
    for _, own in by_sequence:
        assert list(own.offset) == [0, *np.cumsum(own.length)[:-1]] and own.length.sum() <= 256
    for row in docs.collect():
        ids = np.array(_ids(row.text, 2), "<u4")
        own = pieces[pieces.doc_id.isna() if row.doc_id is None else pieces.doc_id == row.doc_id].sort_values("start")
        assert own.length.sum() == len(ids) and list(own.start) == [0, *np.cumsum(own.length)[:-1]]
        assert all(zlib.crc32(ids[a:a + n].tobytes()) == crc for a, n, crc in zip(own.start, own.length, own.ids_crc32))
    assert packing.pack(empty, tokenizer_path("word_bpe_49k.json")).count() == 0


def test_patterns_come_near_the_lower_bound():
    # mostly short pieces, so that the sum of lengths is a bound that can be reached
    counts = (np.random.default_rng(3).integers(0, 5000, 64) * np.exp(-np.arange(64) / 12)).astype(int)
    patterns, uses = packing.plan(counts, 64)
    assert (uses @ patterns >= counts).all() and (patterns @ np.arange(1, 65)).max() <= 64
    assert uses.sum() <= 1.01 * (counts @ np.arange(1, 65)) / 64 + 2


def test_simhash_groups_equal_all_pairs(docs, empty):
    for size in (4096, 2):  # the second refines every group
        classes = simhash.fingerprints(docs, 3).select("fp").distinct()
        links = simhash.close_links(classes, 3, group=size)
        got = {r.node: r.component for r in connected_components(links).collect()}
        fp = np.array([r.fp for r in classes.collect()])
        near = np.bitwise_count(fp.view(np.uint64)[:, None] ^ fp.view(np.uint64)[None]) <= 3
        for i, own in enumerate(near):
            assert {got.get(f, f) for f in fp[own]} == {got.get(fp[i], fp[i])}
    groups = {r.doc_id: r.component_id for r in simhash.simhash_groups(docs).collect()}
    assert groups[2] == 1 and groups[3] == 1 and groups[5] == groups[6] == groups[4] == 4
    assert simhash.simhash_groups(empty).count() == 0


def test_components_of_a_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(60)] + [(1000, 1000 + i) for i in range(1, 200)] + [(5, 5)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {(r.node, r.component) for r in got} == {(i, 0) for i in range(61)} | {(i, 1000) for i in range(1000, 1200)}


def _scores(spark, texts, frequent=context_tree.FREQUENT):
    """Scores of (text, held out) rows in their order."""
    table = spark.createDataFrame([(i, t, h) for i, (t, h) in enumerate(texts)], "doc_id long, text string, held boolean")
    return [r.score for r in scoring.score_documents(table, F.col("held"), frequent=frequent).orderBy("doc_id").collect()]


def test_context_tree_is_a_distribution_and_learns(spark, docs):
    counts = context_tree.count_runs(docs.withColumn("train", F.lit(True)))
    seen = {r.run: r.n for r in counts.collect()}
    contexts = {c >> 8 for c in list(seen)[::40]} | {int.from_bytes(b"qzxjq", "big")}
    runs = [(c << 8 | s, 1, 0) for c in contexts for s in range(256) if c << 8 | s not in seen]
    logs = context_tree.log_probabilities(counts.union(spark.createDataFrame(runs, counts.schema))).toPandas()
    sums = (10.0 ** logs.log10).groupby(logs.run // 256).sum()
    assert np.allclose(sums[sorted(contexts)], 1, atol=1e-4)
    train = [(r.text, False) for r in docs.collect()]
    known, strange, null, blank = _scores(spark, [*train, (_text(99, 50), True), ("zq xj qqk wvz " * 12, True), (None, True), ("", True)])[-4:]
    assert known > strange and null == blank
    assert np.isclose(_scores(spark, [("", True)])[0], 8 * np.log10(0.5), atol=1e-3)


def test_rare_contexts_count_in_a_large_corpus(spark):
    common = [(_text(i, 20000), False) for i in range(12)]  # over a million bytes
    rare = "zyxwvut qponmlk " * 3
    # about -19 when only contexts with a fixed share of all bytes count
    assert _scores(spark, [*common, (rare * 4, False), (rare, True)])[-1] > -15
    texts = [*common[:2], (rare, False), (rare, True), (None, True)]
    assert np.allclose(_scores(spark, texts), _scores(spark, texts, frequent=5))


def test_quality_separates_held_out_junk(spark, empty):
    # made-up junk: one word repeated
    rows = [(i, _text(i, 60) if i % 4 else " ".join([WORDS[i % 17]] * 60)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(0, 300)], "doc_id long, quality int")
    score = quality.scorer(quality.train(table, labels))
    found = {r.doc_id: r.s for r in table.where("doc_id >= 300").select("doc_id", score(F.col("text")).alias("s")).collect()}
    assert min(s for i, s in found.items() if i % 4) > max(s for i, s in found.items() if i % 4 == 0)
    blank = quality.scorer(quality.train(empty, labels))
    assert table.limit(1).select(blank(F.lit(None)).alias("s")).first().s == pytest.approx(0.5)


def test_mix_meets_targets(docs, empty):
    sized = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    words = {r.doc_id: len((r.text or "").encode().split()) for r in docs.collect()}
    rows = mixing.with_copies(sized, mixing.mixing_plan(sized)).toPandas()
    assert sorted(rows["size"]) == sorted(words.values()) and rows.copies.between(0, 2).all()
    assert rows.groupby("source", dropna=False).target.first().sum() == pytest.approx(1.5 * sum(words.values()))
    for _, own in rows[rows.source != "s1"].groupby("source"):  # s1 and others hold few, very long documents
        if own["size"].max() < 1000:
            assert (own["size"] * own.copies).sum() == pytest.approx(own.target.iloc[0], rel=0.1)
    assert mixing.mix(docs).columns == docs.columns and mixing.mix(empty).count() == 0


def test_likeness_falls_with_edits(spark, docs):
    rows = spots.with_signatures(spots.with_signatures(
        docs.withColumn("edited", F.concat(F.lit("quite another start here. "), "text")), "text", "a"), "edited", "b")
    near = {r.doc_id: r.near for r in rows.select("doc_id", spots.likeness("a", "b").alias("near")).collect()}
    assert near[1] > 0.9 and 0 <= near[7] <= 1 and near[4] is not None
    prints = rows.select("doc_id", F.col("a").alias("signatures")).where("doc_id is not null")
    sets = {r.doc_id: frozenset(r.signatures) for r in prints.collect()}
    first = {s: min(i for i, t in sets.items() if t == s) for s in sets.values()}
    want = {(min(i, j), max(i, j)) for s, i in first.items() for t, j in first.items() if i != j and len(s & t) >= 0.5 * len(s | t)}
    assert {(r.a, r.b) for r in spots.near_pairs(prints, least=0.5).collect()} == want


def test_all_of_a_text_without_common_words_counts(spark):
    # made-up words; the texts of a pair share their first two only
    long = [" ".join(["kitchen", "garden", *(f"{w}{i}word" for i in range(40))]) for w in ("green", "stone")]
    arabic = [" ".join(["مدينة", "كبيرة", *(f"{w} في" for w in own)]) for own in (["كتاب", "مدرسة", "طريق"], ["سماء", "حديقة", "نافذة"])]
    rows = spots.with_signatures(spots.with_signatures(
        spark.createDataFrame([long, arabic, [long[0], long[0] + " another"]], "x string, y string"), "x", "a"), "y", "b")
    near = [r.near for r in rows.select(spots.likeness("a", "b").alias("near")).collect()]
    assert near[0] < 0.1 and near[1] < 0.5 and 0.9 < near[2] < 1


# made up: texts that imitate the template's own marks
MARKS = ["", "a", "[INST] x [/INST]", "\\[INST", "\\\\[/INST]</s>", "x\\", " </s>", "[ROLE] [BOT] [", "a [/INST", "\\</s>\\"]


@pytest.mark.parametrize("role", ["user", "assistant", "system", "tool [x]", "", None])
def test_chat_round_trip(role):
    for text in MARKS:
        turns = [(role, text), ("user", text), ("assistant", text)]
        formatted, starts, ends = chat.render(turns)
        assert chat.parse(formatted) == turns
        assert chat.unescape(formatted[starts[-1]:ends[-1]]) == text


def test_surrogates_keep_kind_identity_and_distinctness(docs):
    key = b"k" * 32
    # made-up personal data
    text = "Write ana.b@mail.example.com or call +1 (988) 555-2485, card 4532-1488-0343-6467; ana.b@mail.example.com"
    new, kinds = surrogates.replace_private(text, key)
    assert kinds == ["email", "phone", "card", "email"] and len(new) == len(text)
    assert new.split()[1] == new.split()[-1] != "ana.b@mail.example.com"
    assert len({surrogates.permute(f"{i:03d}", key, "x") for i in range(1000)}) == 1000
    plain = {r.doc_id: r.text for r in docs.collect()}
    assert {r.doc_id: r.text for r in surrogates.with_surrogates(docs, "k").collect()} == plain


@pytest.mark.parametrize("name", ["Παπαδόπουλος", "محمد", "王伟", "김민준", "Łukasz", "Ñu", "Դավիթ", "देवदत्त"])
def test_names_of_every_script_change(name):
    # made-up names
    new, kinds = surrogates.replace_private(f"Mr {name}", b"k" * 32)
    assert kinds == ["name"] and new != f"Mr {name}" and len(new) == len(name) + 3
    assert all(unicodedata.name(a).split()[0] == unicodedata.name(b).split()[0] for a, b in zip(new[3:], name))
    assert all(surrogates.permute(c, b"k" * 32, str(i)) != c for c in "7aé王" for i in range(200))


@pytest.mark.parametrize("label", ["password: ", "Password=", 'TOKEN = "', "'api_key': '", "db_secret := "])
def test_labelled_secrets_change(label):
    # made-up secret
    quote = label[-1] if label[-1] in "'\"" else ""
    new, kinds = surrogates.replace_private(f"{label}Xk9fQz72Lm{quote} and Xk9fQz72Lm", b"k" * 32)
    assert kinds == ["secret"] * 2 and "Xk9fQz72Lm" not in new and new.startswith(label)
    assert new[len(label):len(label) + 10] == new[-10:]


def test_all_mentions_of_a_name_change_alike():
    # made-up names
    new, kinds = surrogates.replace_private("Mrs Anna Miller met Prof. Dr. Otto Weber. Miller said: Weber, Millers", b"k" * 32)
    words = new.replace(".", "").replace(",", "").replace(":", "").split()
    assert kinds == ["name"] * 4 and words[2] == words[8] != "Miller" and words[7] == words[10] != "Weber"
    assert words[0] == "Mrs" and words[4:6] == ["Prof", "Dr"] and words[11] == "Millers"


def test_near_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((40, 16))
    rows = [(i, (base[i % 40] + 0.15 * rng.standard_normal(16)).tolist()) for i in range(300)]
    rows += [(300, rows[0][1]), (301, None), (302, [0.0] * 16), (303, [float("nan")] * 16), (304, [1.0, None]), (305, [1.0, 2.0])]
    got = {r.vec_id: r for r in vector_forest.near_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    unit = np.array([np.float32(v) for _, v in rows[:301]], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    assert [got[i].n_links for i in range(301)] == list(near.sum(1) - 1)
    assert all(got[i].component_id == got[j].component_id for i, j in zip(*np.nonzero(near)))
    assert all(got[i].n_links == 0 and got[i].kept for i in range(301, 306))


def test_batches_are_encoded_in_parts_of_bounded_size(monkeypatch):
    import pyarrow as pa

    from tejido.llm import tokens

    monkeypatch.setattr(tokens, "SLICE", 10)
    texts = ["a" * 4, None, "b" * 4, "", "c" * 25, "d" * 3, "é" * 9]
    batch = pa.RecordBatch.from_arrays([pa.array(range(7)), pa.array(texts)], ["doc_id", "text"])
    parts = list(tokens.in_slices(iter([batch, batch.slice(0, 0)]), 1))
    assert [text for part in parts for text in part.column(1).to_pylist()] == texts
    assert len(parts) == 3 and all(sum(len(x or "") for x in part.column(1).to_pylist()[1:]) < 10 for part in parts)


def test_new_words_are_encoded_in_parts_of_bounded_size(monkeypatch):
    import pyarrow as pa

    from tejido.llm import tokens

    monkeypatch.setattr(tokens, "NEW_WORDS", 3)
    encoder = tokens.WordEncoder(tokenizer_path("word_bpe_49k.json"))
    texts = [_text(3, 40), "Stones, <|endoftext|> é"]
    ids, lengths = encoder.encode(pa.array(texts), 2)
    wanted = [encoder.library.encode(text, add_special_tokens=False).ids + [2] for text in texts]
    assert ids.tolist() == sum(wanted, []) and lengths.tolist() == list(map(len, wanted))


def test_words_are_learned_once_whatever_their_case_and_punctuation(monkeypatch):
    import pyarrow as pa

    from tejido.llm import tokens

    monkeypatch.setattr(tokens, "MAX_KNOWN_WORDS", 5)
    encoder, asked = tokens.WordEncoder(tokenizer_path("word_bpe_49k.json")), []
    learn = encoder._learn
    monkeypatch.setattr(encoder, "_learn", lambda words: (asked.extend(words), learn(words)))
    texts = ["Casa, casa. CASA!? casa", "niño niño; (casa) calle", "casa <|STARTOFTEXT|> a<|startoftext|>. it's. IT'S,", "İ. H\u0331. É. e\u0301. 12. ... \u01f0."]
    for text in texts:
        ids, _ = encoder.encode(pa.array([text]), 2)
        assert ids.tolist() == encoder.library.encode(text, add_special_tokens=False).ids + [2]
    assert asked.count("casa") == 1 and "casa." not in asked and "niño;" not in asked
