"""Corpus operators against plain restatements, on small rows made up for these tests."""

from __future__ import annotations

import os
import random
import re
import uuid

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from cabstack.llm import bpe, host_rules, mixing, privacy, resampling, simhash, toxicity, tree_model

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, key string, text_key string"
WORDS = "amber birch cedar delta ember fjord grove heath inlet jetty knoll lagoon marsh north ocean pines".split()


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def rows():
    texts = [prose(1, 80), prose(1, 80), prose(1, 80) + " tail", prose(2, 60), None, "", " \n\t", "One", "two Words",
             "É" * 300, prose(3, 30_000), "x" * 200_000, "a b c " * 40, "line one\nline one\n" + prose(4, 60)]
    out = [(i, t, None if i == 3 else "en", None if i == 5 else f"s{i % 2}", len(t or ""), "a", "b", "c") for i, t in enumerate(texts)]
    return [*out, out[0], out[0]]  # repeated rows


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_measures_equal_a_plain_count(docs, empty, rows):
    def plain(text):
        words = re.findall("[^\x20\x09-\x0D]+", text or "")
        at = {}
        for i in range(len(words) - 2):
            at.setdefault(tuple(words[i:i + 3]), []).append(i)
        covered = {j for v in at.values() if len(v) > 1 for i in v for j in range(i, i + 3)}
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\x0b\x0c\r")]
        return len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered)
    judged = host_rules.judge_documents(docs).collect()
    assert sorted((r.doc_id, r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) for r in judged) == sorted(
        (r[0], *plain(r[1])) for r in rows)
    assert all(not r.kept for r in judged if r.base_failed)
    assert host_rules.judge_documents(empty).count() == 0


def test_host_rates_shrink_small_hosts_more(spark):
    judged = [("big", i < 90) for i in range(100)] + [("small", True)] + [("good", False)] * 100 + [(None, True)] * 5
    rates = {r.source: r.host_rate for r in host_rules.host_rates(spark.createDataFrame(judged, "source string, failed boolean")).collect()}
    assert set(rates) == {"big", "small", "good"}
    assert rates["good"] < 0.1 < rates["small"] < 1 and abs(rates["big"] - 0.9) < 0.02


def test_raked_weights_meet_their_targets(spark, docs, empty):
    cells = spark.createDataFrame([("a", "x", 10), ("a", "y", 30), ("b", "x", 50), (None, "y", 10)], "source string, lang string, tokens long")
    targets = {"source": spark.createDataFrame([("a", .5), ("b", .3), (None, .2)], "source string, share double"),
               "lang": spark.createDataFrame([("x", .4), ("y", .6)], "lang string, share double")}
    raked = mixing.rake(cells, targets).toPandas()
    for margin, goal in targets.items():
        for value, share in goal.collect():
            mine = raked[margin].isna() if value is None else raked[margin] == value
            assert abs(raked.weight[mine].sum() / 100 - share) < 0.002
    mixed = mixing.with_probabilities(docs)
    assert mixed.count() == docs.count() and mixed.columns[:len(docs.columns)] == docs.columns
    assert mixed.where("mix_tokens = 0 and not mix_selected").count() == 0
    assert mixing.with_probabilities(empty).count() == 0


def test_few_cells_are_raked_without_a_job_for_each_pass(spark):
    made = [(s, la, t, 1 + random.Random(f"{s}{la}{t}").randrange(500) ** 2) for s in ("a", "b", None) for la in ("x", "y") for t in (0, 1, None)]
    cells = spark.createDataFrame(made, "source string, lang string, topic int, tokens long").coalesce(1)
    targets = {m: mixing.tempered_shares(cells.where("topic IS NOT NULL") if m == "topic" else cells, m, 0.6) for m in mixing.MARGINS}
    context, jobs, found = spark.sparkContext, {}, {}
    for local in (0, len(made)):
        context.setJobGroup(group := f"rake-{uuid.uuid4().hex}", "rake")
        found[local] = mixing.rake(cells, targets, local).toPandas().sort_values(["tokens", "weight"])
        jobs[local] = len(context.statusTracker().getJobIdsForGroup(group))
    context.setLocalProperty("spark.jobGroup.id", None)
    by_spark, in_memory = found.values()
    assert np.allclose(by_spark[["weight", "probability"]], in_memory[["weight", "probability"]], rtol=1e-9)
    assert jobs[len(made)] < 60 < jobs[0], jobs


def test_an_id_on_two_texts_loses_no_group(spark):
    # id 2 is a copy in the group of 1 and the smallest id of another group
    made = [(1, prose(1, 80)), (2, prose(1, 80)), (2, prose(2, 80)), (3, prose(2, 80)), (4, prose(5, 80)), (4, prose(5, 80)), (None, None)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(made, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([made[0], made[2], made[4], made[6]], key=str)


def test_topics_follow_all_words(spark, docs):
    # made-up texts: filler that all share, and two subjects with words of their own
    subject = [["glacier", "moraine", "crevasse"], ["sonata", "cadenza", "fermata"]]
    made = [(i, f"{'opening' * (i % 7)} " + " ".join(random.Random(i).choices(WORDS, k=60) + random.Random(i).choices(subject[i % 2], k=9)),
             "en") for i in range(40)]
    made += [(100 + i, prose(i, 60), "en") for i in range(900)]
    texts = spark.createDataFrame(made, "doc_id long, text string, lang string")
    telling = mixing.telling_classes(texts)
    found = texts.where("doc_id < 100").select("doc_id", mixing.word_topic(telling).alias("topic")).toPandas()
    for kind in (0, 1):
        assert found.topic[found.doc_id % 2 == kind].value_counts(normalize=True).iloc[0] > 0.5
    assert texts.where("doc_id >= 100").select(mixing.word_topic(telling).alias("topic")).where("topic IS NOT NULL").isEmpty()
    once = mixing.with_probabilities(docs.withColumn("cell_source", F.lit("mine")))
    again = mixing.with_probabilities(once)
    assert again.columns == once.columns and sorted(map(str, again.collect())) == sorted(map(str, once.collect()))


def test_texts_are_taken_apart_once(spark, docs):
    reads = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch
    mixing.with_probabilities(docs.mapInArrow(counted, docs.schema)).collect()
    assert reads.value == docs.count()


def test_masking_leaves_clashing_columns(spark, docs):
    named = docs.withColumns({"mask_terms": F.lit("mine"), "mask_key": F.lit(1), "mask_text": F.lit(2)})
    masked = privacy.mask_documents(named)
    assert masked.columns == named.columns and masked.where("mask_terms = 'mine'").count() == docs.count()


def test_sample_meets_targets_on_skewed_sources(spark):
    made = [(i, prose(i, 50), "en" if i % 3 else "de", "big" if i % 10 else "small") for i in range(400)]
    mixed = mixing.with_probabilities(spark.createDataFrame(made, "doc_id long, text string, lang string, source string"),
                                      {"source": spark.createDataFrame([("big", .5), ("small", .5)], "source string, share double"),
                                       "lang": spark.createDataFrame([("en", .4), ("de", .6)], "lang string, share double")}).toPandas()
    expected = mixed.mix_tokens * mixed.mix_probability
    assert mixed.mix_probability.max() <= 1 and expected.sum() > 0.1 * mixed.mix_tokens.sum()
    assert abs(expected[mixed.source == "small"].sum() / expected.sum() - 0.5) < 0.002
    assert abs(expected[mixed.lang == "de"].sum() / expected.sum() - 0.6) < 0.002


def test_toxicity_learns_marked_words(spark, docs, empty):
    # made-up labels: texts with the word "grimble" are marked
    made = [(i, prose(i, 40) + (" grimble" if i % 3 == 0 else "")) for i in range(600)]
    texts = spark.createDataFrame(made, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(400)] + [(None, 1), (1, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(texts, labels)
    scored = toxicity.score_toxicity(texts, model).where("doc_id >= 400").collect()
    assert np.mean([r.predicted == (r.doc_id % 3 == 0) for r in scored]) > 0.98
    assert toxicity.drop_toxic(docs, model).columns == docs.columns
    assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(docs, model).collect())
    assert toxicity.score_toxicity(empty, toxicity.fit_toxicity(empty, labels)).count() == 0


def test_resampling_prefers_target_text(spark, docs, empty):
    made = [(i, prose(i, 50) if i % 2 else "zz " * 50, i % 2 == 1) for i in range(200)]
    got = resampling.resample(spark.createDataFrame(made, "doc_id long, text string, good boolean"), "good", 0.5).collect()
    assert sum(r.kept for r in got) == 100 and all(r.doc_id % 2 for r in got if r.kept)
    assert resampling.resample(docs.withColumn("good", F.lit(None).cast("boolean")), "good", 1.0).where("kept").count() == docs.count()
    assert resampling.resample(empty.withColumn("good", F.lit(True)), "good", 0.5).count() == 0


def test_fingerprints_and_groups_equal_brute_force(docs, empty, rows):
    def plain(text):
        words = [w for w in re.split("[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
        grams = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    got = simhash.near_duplicate_groups(docs).collect()
    prints = {r[0]: plain(r[1]) for r in rows}
    assert {r.doc_id: r.fingerprint % 2**64 for r in got} == prints
    assert len(got) == len(rows)
    want = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            want[i] = min(want[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2)
    assert {r.doc_id: r.component_id for r in got} == want
    kept = simhash.drop_near_duplicates(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values())) and kept.columns == docs.columns
    assert simhash.near_duplicate_groups(empty).count() == 0


@pytest.mark.parametrize("split_from", [4096, 2])
def test_links_join_everything_within_the_radius(spark, monkeypatch, split_from):
    monkeypatch.setattr(simhash, "SPLIT_FROM", split_from)  # also when every group is split again
    draw = random.Random(5)
    prints = {draw.getrandbits(64) for _ in range(40)}
    for p in list(prints):
        for _ in range(6):
            p ^= 1 << draw.randrange(64) | 1 << draw.randrange(64)
            prints.add(p)
    prints = sorted(prints)
    table = spark.createDataFrame([(i, p - 2**64 if p >= 2**63 else p) for i, p in enumerate(prints)], "node long, fingerprint long")
    got = {r.node: r.component for r in simhash.components(simhash.fingerprint_links(table)).collect()}
    root = np.arange(len(prints))
    pairs = [(i, j) for i, p in enumerate(prints) for j, q in enumerate(prints[:i]) if (p ^ q).bit_count() <= 2]
    root = simhash.merge_roots(root, *np.array(pairs).T)
    assert [got.get(i, i) for i in range(len(prints))] == root.tolist()


def test_bit_planes_find_the_pairs_of_a_plain_comparison():
    draw = np.random.default_rng(3)
    block = draw.integers(0, 2**64, 150, np.uint64)
    block[75:] = block[:75] ^ (np.uint64(1) << draw.integers(0, 64, 75).astype(np.uint64))
    for radius in (0, 1, 2, 5):
        a, b = simhash.near_pairs(block[:90], block, radius)
        assert {*zip(a.tolist(), b.tolist())} == {(i, j) for i in range(90) for j in range(150) if int(block[i] ^ block[j]).bit_count() <= radius}


def test_base_spans_equal_plain_patterns():
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]

    def plain(text):
        digits = [lambda m: True, lambda m: all(int(p) < 256 for p in m.split(".")),
                  lambda m: 14 <= len(d := re.sub("[ -]", "", m)) <= 19 and privacy.luhn(d), lambda m: 10 <= len(re.sub("[^0-9]", "", m)) <= 15]
        return sorted((m.start(), k, m.end()) for k, p in enumerate(patterns) for m in re.finditer(p, text) if digits[k](m[0]))
    draw = random.Random(8)
    for _ in range(20_000):
        text = "".join(draw.choices("012345a.@-+ (é", k=draw.randrange(45)))
        assert privacy.base_spans(text) == plain(text)
    assert privacy.luhn("4111111111111111") and not privacy.luhn("4111111111111112")


def test_words_that_reveal_an_address_are_masked(spark, docs, empty):
    # invented people and addresses
    made = [(i, f"{prose(i, 30)} quillfeather writes from q@mail.example {prose(i + 50, 30)}", 0) for i in range(5)]
    made += [(i, prose(i, 60), 0) for i in range(5, 60)]
    masked = privacy.mask_documents(spark.createDataFrame(made, "doc_id long, text string, n_chars int")).collect()
    for r in masked:
        assert "quillfeather" not in r.text and "q@" not in r.text and r.n_chars == len(r.text)
        assert ("[EMAIL]" in r.text) == (r.doc_id < 5)
        assert sum(w in r.text.split() for w in WORDS) > 5  # ordinary words stay
    same = privacy.mask_documents(docs)
    assert same.columns == docs.columns and sorted(map(str, same.select("text").collect())) == sorted(map(str, docs.select("text").collect()))
    assert privacy.personal_data(empty).count() == 0 and privacy.personal_data(docs).count() == docs.count()


def test_names_beside_rare_addresses_are_masked(spark):
    # invented people and addresses; every address occurs in one text
    made = [(0, f"{prose(0, 30)} quillfeather writes from q@mail.example {prose(50, 30)}")]
    made += [(i, f"{prose(i, 30)} thistlewood writes from t{i}@mail.example {prose(i + 50, 30)}") for i in range(1, 5)]
    made += [(i, prose(i, 60) + " writes from") for i in range(5, 60)]
    for r in privacy.mask_documents(spark.createDataFrame(made, "doc_id long, text string")).collect():
        assert "quillfeather" not in r.text and "thistlewood" not in r.text
        assert "writes from" in r.text and sum(w in r.text.split() for w in WORDS) > 5


def test_revealing_words_are_masked_in_the_whole_text(spark):
    # invented people and addresses
    made = [(i, f"Quillfeather {prose(i, 30)} Bo writes from q@mail.example {prose(i + 50, 300)} quillfeather, Bo") for i in range(4)]
    made += [(i, prose(i, 60) + " writes from") for i in range(4, 60)]
    for r in privacy.mask_documents(spark.createDataFrame(made, "doc_id long, text string")).collect():
        assert "uillfeather" not in r.text and "Bo" not in r.text and r.text.count("[TERM]") == 4 * (r.doc_id < 4)


def test_tokens_equal_the_tokenizers_library(docs, empty):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for r in docs.join(bpe.encode_documents(docs, path), "doc_id").select("text", "token_ids", "n_tokens", "decoded").collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert r.token_ids == ids and r.n_tokens == len(ids) and r.decoded == library.decode(ids, skip_special_tokens=False)
    own = bpe.WordBpe(open(path, encoding="utf-8").read())
    draw = random.Random(2)
    texts = ["".join(chr(draw.choice((draw.randrange(0x250), draw.randrange(0x300, 0x3d0), draw.randrange(0x2000, 0x2070)))) for _ in range(9))
             for _ in range(3000)] + ["<|endoftext|>a <|startoftext|>", "ΑΣ Σ", "aaaa" * 30]
    for text, (_, ids, decoded) in zip(texts, own.batch(texts)):
        want = library.encode(text, add_special_tokens=False).ids
        assert ids == " ".join(map(str, want)) and decoded == library.decode(want, skip_special_tokens=False)
    assert bpe.encode_documents(empty, path).count() == 0


def chances_of(spark, counts: dict[int, int], contexts: list[int]) -> np.ndarray:
    """log10 probability of each byte value in the contexts (three bytes as one number), from counted cells."""
    asked = {context << 8 | byte: 0 for context in contexts for byte in range(256)}
    found = tree_model.context_tree(spark.createDataFrame(list((asked | counts).items()), "item long, n long")).toPandas()
    return found.set_index("item").log_p[list(asked)].to_numpy().reshape(len(contexts), 256)


def test_byte_probabilities_sum_to_one_and_compress(spark):
    text = (prose(1, 4000) + " ").encode()
    cells, begin, end = tree_model.coded_bytes([text, b""])
    counts = dict(zip(*(x.tolist() for x in np.unique(cells[begin[0]:end[0]], return_counts=True))))
    asked = tree_model.coded_bytes([prose(9, 500).encode()])[0]
    contexts = np.unique(np.concatenate([np.array(list(counts)) >> 8, asked >> 8, [0xFFFEFD, 0x610000]])).tolist()
    table = chances_of(spark, counts, contexts)
    assert np.allclose((10.0 ** table).sum(1), 1, atol=1e-3)
    assert -table[np.searchsorted(contexts, asked >> 8), asked & 255].mean() * np.log2(10) < 1.5  # bits a byte


def test_context_tree_mixes_depths_as_defined(spark):
    # one decision with different counts in two contexts, worked out by the recursion's definition
    table = chances_of(spark, {1 << 8 | 255: 3, 2 << 8: 2}, [1])

    def kt(zeros, ones):
        p = 1.0
        for k in range(zeros):
            p *= (k + .5) / (k + 1)
        for k in range(ones):
            p *= (k + .5) / (zeros + k + 1)
        return p
    weighted = {}
    for zeros, ones in ((0, 3), (2, 0)):
        p = kt(zeros, ones)  # each deeper context holds the same counts, so all depths agree
        weighted[ones] = p
    share = kt(2, 3) / (kt(2, 3) + weighted[3] * weighted[0])
    first_bit = share * (3.5 / 6) + (1 - share) * (3.5 / 4)
    assert np.isclose((10.0 ** table[0, 128:].astype(float)).sum(), first_bit, atol=1e-4)


def test_contexts_tell_all_bytes_apart(spark):
    # made-up texts: what follows depends on bytes that share their low five bits
    made = [(i, "000a" * 20 if i % 2 else "pppb" * 20) for i in range(40)] + [(100, "000a" * 20), (101, "000b" * 20)]
    scored = tree_model.score_documents(spark.createDataFrame(made, "doc_id long, text string"), F.col("doc_id") < 100)
    score = {r.doc_id: r.score for r in scored.collect()}
    assert score[100] > -4 and score[101] < -20


def test_joined_cells_score_like_sent_ones(docs, monkeypatch):
    def scores():
        return {r.doc_id: (r.n_known, r.base_score, r.score) for r in tree_model.score_documents(docs, F.col("doc_id") % 3 != 0).collect()}
    sent = scores()
    for most in (0, 40):
        monkeypatch.setattr(tree_model, "MAX_FREQUENT", most)
        joined = scores()
        assert joined.keys() == sent.keys() and all(np.allclose(joined[i], sent[i]) for i in sent)


def test_scores_cover_odd_rows(docs, empty):
    got = tree_model.score_documents(docs, F.col("doc_id") != 3).collect()
    assert len(got) == docs.count() and all(r.score < 0 and r.base_score <= 0 for r in got)
    assert {r.n_tokens for r in got if r.doc_id in (4, 5, 6)} == {1}
    assert tree_model.score_documents(empty, F.lit(True)).count() == 0
