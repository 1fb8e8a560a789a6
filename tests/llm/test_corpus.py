"""Corpus operators against brute force, on small rows made up for these tests."""

from __future__ import annotations

import os
import random
import re
import tempfile
import zlib
from collections import Counter
from functools import lru_cache

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tastemap.llm import (
    components, duplicates, language, licenses, mixing, packing, quality, search, sharding,
    token_files, tokens, urls,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, file string"


def _text(seed, words=120, letters="abcdefghij"):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(letters, k=pick.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Plain, copied, edited, empty, null, very long and repeated rows."""
    base = _text(1)
    edited = " ".join(["changed", *base.split()[1:]])
    texts = [base, base, edited, "", None, _text(2, 30_000), "one", "  \n ", "é  ü\t\n x"]
    texts += [_text(i) for i in range(10, 60)]
    rows = [(i, t, ["en", "de", None][i % 3], "hot" if i % 3 else None, len(t or ""), "x")
            for i, t in enumerate(texts)]
    rows += [rows[0], (None, "no id", None, "hot", 5, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


@lru_cache
def _tokenizer():
    tokenizer = Tokenizer.from_file(tokens.tokenizer_file())
    tokenizer.encode_special_tokens = True
    return tokenizer


def _ids(text):
    return [*_tokenizer().encode(text or "", add_special_tokens=False).ids, 2]


def test_encoder_equals_the_library():
    encoder, pick = tokens.Encoder(tokens.tokenizer_file()), random.Random(3)
    parts = ["a", "Word", " ", "  ", "\n", "\t", "1", ".", "'s", "é", "\x1c", "　", "中"]
    for _ in range(3000):
        text = "".join(pick.choices(parts, k=pick.randint(0, 12)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == _ids(text)[:-1]


def test_packing_holds_every_piece_once(docs, none):
    rows = packing.pack_documents(docs).toPandas()
    assert rows["doc_id"].nunique(dropna=False) == docs.select("doc_id").distinct().count()
    assert rows["length"].sum() == sum(len(_ids(r.text)) for r in docs.collect())
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        ends = sequence["length"].cumsum()
        assert ends.iloc[-1] <= 1024
        assert (sequence["offset"] == ends - sequence["length"]).all()
    assert rows["sequence_id"].nunique() <= rows["length"].sum() / 1024 * 1.05 + 2
    assert packing.pack_documents(none).count() == 0


def test_sequences_follow_the_mixed_order(spark):
    # Made-up texts: one source has long documents only, the other short ones.
    rows = [(i, _text(i, 900 if i % 8 == 0 else 60), "long" if i % 8 == 0 else "short")
            for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    mixed = mixing.in_mixed_order(docs, position="place")
    place = {r.doc_id: r.place for r in mixed.collect()}
    found = packing.pack_documents(mixed, order="place").toPandas()
    assert sorted(found["doc_id"].unique()) == list(range(800))
    assert found.groupby("sequence_id")["length"].sum().max() <= 1024
    assert sorted(found["sequence_id"].unique()) == list(range(found["sequence_id"].nunique()))
    found["place"] = found["doc_id"].map(place)
    means = found.groupby("sequence_id")["place"].mean()
    assert means.is_monotonic_increasing
    # Pieces from different blocks share sequences, so the order is not perfect.
    assert found["place"].corr(found["sequence_id"]) > 0.8


def test_plan_covers_the_histogram():
    pick = random.Random(5)
    histogram = {n: pick.randint(1, 50) for n in pick.sample(range(1, 65), 40)}
    plan, total = packing.plan_sequences(histogram, 64), Counter()
    for content, times in plan:
        assert times > 0 and sum(a * b for a, b in content.items()) <= 64
        for length, copies in content.items():
            total[length] += copies * times
    assert dict(total) == histogram


def test_quality_counts_equal_brute_force(spark, docs, none):
    labels = spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int")
    found = {r.doc_id: r for r in quality.judge_documents(docs, labels).collect()}
    assert quality.judge_documents(none, labels).count() == 0
    for row in docs.collect():
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        counts, repeated = Counter(windows), set()
        for i, window in enumerate(windows):
            if counts[window] > 1:
                repeated |= {i, i + 1, i + 2}
        got = found[row.doc_id]
        assert (got.n_words, got.word_chars, got.n_repeat_words) == (
            len(words), sum(map(len, words)), len(repeated))
        assert got.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))


def test_few_hundred_labels_give_cutoffs(spark):
    # Made-up texts; every tenth is spoilt with symbols.
    rows = [(i, _text(i, 60).replace(" ", " ### " if i % 10 == 0 else " "), ["en", "de"][i % 20 > 9])
            for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame(
        [(i, int(i % 10 > 0), 0) for i in range(600)], "doc_id long, quality int, toxic int")
    found = quality.judge_documents(docs, labels).collect()
    assert not any(r.base_failed for r in found)
    assert {r.doc_id for r in found if not r.kept} == set(range(0, 600, 10))


def test_shards_are_near_equal_and_slots_gapless(docs, none):
    usual = docs.filter((F.length("text") < 10_000) | F.col("text").isNull())
    rows = sharding.shard_documents(usual, 4).toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert len(rows) == usual.count() and len(sizes) == 4
    assert sizes.max() - sizes.min() <= 2 * rows["size"].max()
    for _, shard in rows.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    assert sharding.shard_documents(none, 4).count() == 0


def test_languages_are_told_apart(spark, none):
    rows = [(i, _text(i, 60, "abcdef" if i % 2 else "defghi"), "x" if i % 2 else "y")
            for i in range(80)] + [(90, None, "x"), (91, "12 !", "x")]
    found = language.identify_languages(
        spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    truth = {r[0]: r[2] for r in rows} | {90: "und", 91: "und"}
    assert all(truth[r.doc_id] == r.lang_pred for r in found) and len(found) == len(rows)
    assert language.identify_languages(none).count() == 0


def test_languages_with_many_letters_are_told_apart():
    # Made-up languages: one with 80 letters, two with 400 different ones each.
    def speak(seed, first, count):
        words = ["".join(map(chr, range(x, x + 4))) for x in range(first, first + count, 4)]
        return " ".join(random.Random(seed).choices(words, k=300))

    known = {"a": (0x3400, 80), "b": (0x4E00, 400), "c": (0x6000, 400)}
    samples = {name: speak(1, *letters) * (5 if name == "a" else 1) for name, letters in known.items()}
    model = language.LanguageModel(samples)
    cost, _ = model.parse([speak(2, *letters) for letters in known.values()], model._codes())
    assert cost.argmin(axis=1).tolist() == [0, 1, 2]


def test_short_texts_teach_languages(spark):
    # Made-up texts of about 20 characters in two languages.
    rows = [(i, _text(i, 4, "abcdef" if i % 2 else "defghi")[:20], "x" if i % 2 else "y")
            for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.identify_languages(docs).collect()
    assert {r.lang_pred for r in found} == {"x", "y"}
    held = [r for r in found if r.held_out]
    assert sum(r.lang_pred == rows[r.doc_id][2] for r in held) >= 0.9 * len(held) > 50


def test_phrases_equal_a_plain_parse():
    samples = {"x": _text(1, 300, "abcdé"), "y": _text(2, 300, "cdefg") * 2}
    texts = [_text(3, 40, "abcdefgh"), "A b-C, dé!", "", "12", _text(4, 130, "abcdé")]
    model = language.LanguageModel(samples)
    cost, _ = model.parse(texts, model._codes())

    def plain(text):
        return re.sub(r"[^a-zé]+", " ", text.lower())

    for text, costs in zip(texts[:2] + texts[4:], cost[[0, 1, 4]]):
        rest = plain(text)
        for name, got in zip(model.languages, costs):
            known, phrase, phrases = plain(samples[name]), "", 1
            for char in rest:
                if phrase + char not in known:
                    phrase, phrases = "", phrases + 1
                phrase += char if char in known else ""
            assert abs(got - phrases * np.log2(max(1000, len(samples[name])) + 2) / len(rest)) < 1e-9
    assert cost[2:4].tolist() == [[0, 0]] * 2


def test_packed_moves_equal_the_automaton():
    pick = random.Random(4)
    moves = language.suffix_automaton([pick.randrange(1, 300) for _ in range(2000)])
    owner, target, restart = language.packed_moves(moves, 301)
    numbers, waiting = {0: 0}, [0]
    while waiting:
        state = waiting.pop()
        at = numbers[state]
        found = {code for code in range(301) if owner[at + code] == at}
        assert found == set(moves[state])
        for code, following in moves[state].items():
            if following not in numbers:
                waiting.append(following)
            assert numbers.setdefault(following, target[at + code]) == target[at + code]
    assert len(set(numbers.values())) == len(moves)
    assert all(~restart[code] == numbers[state] for code, state in moves[0].items())


def test_all_texts_outside_the_samples_set_the_usual_cost(spark):
    # Made-up texts: many long ones that are easy to parse, fewer short ones that aren't.
    known = _text(1, 300)
    model = language.LanguageModel({"a": known, "b": _text(2, 300, "uvwxyz")})
    texts = [known[i : i + 200] for i in range(300)] + [_text(i, 8) for i in range(100, 140)]
    labelled = spark.createDataFrame([("a", x) for x in texts], "lang string, text string")
    language.learn_usual_costs(model, labelled)
    costs = model.parse(texts, model._codes())[0][:, 0]
    assert abs(model.usual["a"] - np.percentile(costs, 99)) < 2e-3
    assert model.usual["a"] > costs[:300].max()


def test_only_known_languages_stay(spark):
    # Made-up languages: words of a few fixed syllables each; z has no labels.
    def speak(seed, syllables):
        pick = random.Random(seed)
        return " ".join("".join(pick.choices(syllables, k=pick.randint(1, 3))) for _ in range(80))

    x, y, z = ["ba", "ken", "lo", "mi"], ["tur", "es", "ag", "no"], ["wop", "ji", "quz", "fy"]
    rows = [(i, speak(i, x if i % 2 else y), "x" if i % 2 else "y") for i in range(200)]
    rows += [(200, speak(200, x), None), (201, speak(201, z), None), (202, "12 !", None),
             (203, _text(203, 80, "abcdefghijklmnopqrstuvwxyz"), None), (204, "ba ken", "short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in language.keep_known_languages(docs).collect()}
    assert kept == {*range(201), 204}
    short = docs.filter("doc_id > 200")
    assert language.keep_known_languages(short).count() == 4


def test_mixing_stays_within_a_block():
    quotas = mixing.block_quotas({"a": 5.0, "b": 3.0, "c": 0.7}, 100)
    done = Counter()
    for slot, (source, block) in enumerate(mixing.period_schedule(quotas), 1):
        assert block == done[source]
        done[source] += 1
        assert all(abs(done[s] - slot * q / 100) < 1 for s, q in quotas.items())


def test_mixing_keeps_all_rows(docs, none):
    before, after = docs.collect(), mixing.in_mixed_order(docs).collect()
    assert sorted(map(repr, before)) == sorted(map(repr, after))
    assert mixing.in_mixed_order(none).count() == 0


def test_near_copies_are_grouped(docs, none):
    groups = {r.doc_id: r.group_id for r in duplicates.duplicate_groups(docs).collect()}
    assert groups[0] == groups[1] == groups[2] == 0
    assert all(g == i for i, g in groups.items() if i not in (0, 1, 2))
    kept = [r.doc_id for r in duplicates.keep_one_of_each(docs).collect()]
    assert sorted(kept, key=str) == sorted(set(groups) - {1, 2}, key=str)
    assert duplicates.duplicate_groups(none).count() == 0


def test_edited_copies_are_found(spark):
    # Made-up texts; of each copy every 16th word is changed.
    rows = []
    for i in range(60):
        words = _text(i, 200).split()
        rows += [(i, " ".join(words))]
        rows += [(100 + i, " ".join("new" if n % 16 == i % 16 else w for n, w in enumerate(words)))]
        # A passage of half the words doesn't make a copy.
        rows += [(200 + i, " ".join(words[:100] + _text(300 + i, 100).split()))]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    group = {r.doc_id: r.group_id for r in duplicates.duplicate_groups(table).collect()}
    assert sum(group[100 + i] == i for i in range(60)) >= 57
    assert all(group[200 + i] == 200 + i for i in range(60))


def test_similar_pairs_equal_brute_force():
    rng = np.random.default_rng(5)
    passage = rng.integers(0, 1 << 32, 60, np.uint32)
    seqs = [np.concatenate([passage, rng.integers(0, 1 << 32, n, np.uint32)])
            for n in rng.integers(0, 90, 40)]
    for x in list(seqs):
        changed = x.copy()
        changed[: rng.integers(0, len(x) // 4)] = 7
        seqs.append(changed[np.sort(np.unique(changed, return_index=True)[1])])
    allowed = np.triu(np.ones((len(seqs), len(seqs)), bool), 1)
    expected = [(x, y) for x, y in np.argwhere(allowed).tolist()
                if duplicates.aligned_similarity(seqs[x], seqs[y], 0.8) >= 0.8]
    assert len(expected) > 20
    assert duplicates.similar_pairs(seqs, allowed, 0.8) == expected


def test_components_of_a_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 51), (7, 7)], "a int, b int")
    found = {r.node: r.component for r in components.connected_components(edges).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 50: 50, 51: 50}


def test_verdicts_spread_over_aliases(spark):
    link = '<link rel="canonical" href="{}">'
    rows = [
        (1, "http://a.example.com/de/1", ""), (2, "http://other.test/x", link.format(
            "http://a.example.com/de/1")), (3, "http://x.test/y", '<meta http-equiv="refresh" '
            'content="0; url=http://other.test/x">'), (4, None, None), (5, "plain", ""),
        (6, "https://WWW.Example.NET/en/a?b#c", ""), (7, "http://site.net/a", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r for r in urls.judge_pages(pages).collect()}
    assert [found[i].verdict for i in range(1, 8)] == [
        "block", "block", "block", "allow", "allow", "allow", "block"]
    assert (found[6].host, found[6].path, found[6].rule) == (
        "www.example.net", "/en/a", "example.net/en/")
    assert (found[4].host, found[4].path, found[5].host) == ("", "", "")


def test_relative_and_escaped_targets_are_aliases(spark):
    link, blocked = '<link rel="canonical" href="{}">', "http://example.com/de/"
    rows = [
        (1, "http://a.test/x/1", link.format("next.html")), (2, "http://a.test/x/next.html", link.format(
            blocked)), (3, "http://b.test/x/y/1", link.format("../a")), (4, "http://b.test/x/a",
        '<meta http-equiv="refresh" content="0; url=?id=2&amp;copy=3">'),
        (5, "http://b.test/x/a?id=2&copy=3", link.format(blocked)),
        (6, "http://c.test/", link.format("//a.test/x/1")), (7, "http://d.test/", link.format("e")),
        (8, "http://f.test/", link.format("http://[bad"))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.verdict for r in urls.judge_pages(pages).collect()}
    assert {i for i in found if found[i] == "allow"} == {7, 8}
    assert urls.resolved("http://a.test/b", "?x=1&copy=2&lt;&#38;") == "http://a.test/b?x=1&copy=2<&"


def test_token_files_round_trip(spark, docs, none):
    folder = tempfile.mkdtemp(prefix="run-")
    manifest = token_files.write_token_files(docs, folder)
    rows = token_files.read_token_files(manifest).toPandas().sort_values("start")
    want = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0))
    sizes = [len(_ids(r.text)) for r in want]
    assert rows["n_tokens"].tolist() == sizes
    assert rows["start"].tolist() == [sum(sizes[:i]) for i in range(len(sizes))]
    assert rows["ids_crc32"].tolist() == [
        zlib.crc32(np.array(_ids(r.text), "<u4").tobytes()) for r in want]
    shards = [token_files.TokenShard(r.path) for r in manifest.collect()]
    for row in want[1:]:
        found = [x for s in shards if (x := s.get(row.doc_id)) is not None]
        assert [x.tolist() for x in found] == [_ids(row.text)]
    assert all(s.get(10**9) is None for s in shards)
    empty = token_files.write_token_files(none, os.path.join(folder, "none"))
    assert token_files.read_token_files(empty).count() == 0


def test_licenses_are_found_in_place(spark, none):
    rows = [(1, _text(4) + " Released under the MIT License.\n" + _text(5)), (2, _text(6)),
            (3, None), (4, ""), (5, "ALL RIGHTS RESERVED")]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license, r.word) for r in found} == {
        (1, "mit", 120), (5, "all-rights-reserved", 0)}
    assert licenses.find_licenses(none).count() == 0


def test_search_equals_brute_force(spark):
    pick = random.Random(9)
    vectors = {i: [pick.uniform(-1, 1) for _ in range(20)] for i in range(450)}
    vectors[7] = vectors[8]
    rows = [*vectors.items(), (1000, None), (1100, [float("nan")] * 20), (1200, [None] * 20)]
    found = search.nearest_embeddings(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    whole = {i: np.floor(np.array(v) * 1024) for i, v in vectors.items()}
    for query in range(0, 450, 100):
        best = sorted((-int(v @ whole[query]), i) for i, v in whole.items() if i != query)[:10]
        got = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert got == [(n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert {r.query_id for r in found} == set(range(0, 450, 100))
