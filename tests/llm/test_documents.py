"""Corpus operators on small made-up documents, compared with plain Python versions."""

import hashlib
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import byte_bpe, exact_dedup, language_id, near_dedup, packing, quality, sharding, toxicity
from tessera.llm.common import sampled

SCHEMA = "doc_id long, text string, lang string, score double, bucket string, kept string, owner string"
WORDS = "the river runs past an old mill where seven grey geese sleep until morning brings cold light over wet fields".split()
LONG = " ".join(f"{w}{i % 97}" for i in range(3000) for w in WORDS[:3])
TEXTS = [
    "Same text", "same TEXT", None, "", "É x", "é x", " ".join(WORDS), " ".join([*WORDS[:-1], "meadows"]),
    "one", "one two", "\x1c odd\x1d white\x85space here", "<|endoftext|> don't 1234 ...", "你好 world 🙂", LONG, LONG + " end",
]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    """Made-up rows with nulls, copies, a repeated row and columns that operators use names of."""
    rows = [(i, t, "en", 0.5, "b", "k", "o") for i, t in enumerate(TEXTS)]
    path = str(tmp_path_factory.mktemp("docs"))
    spark.createDataFrame([*rows, rows[0]], SCHEMA).repartition(3).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda t: exact_dedup.F.lit("all alike")])
def test_exact_copies_are_found_by_full_text_even_when_digests_collide(docs, digest):
    found = exact_dedup.deduplicate(docs, digest=digest)
    assert found.count() == 16
    expected = {0: (1, 3), 1: (1, 3), 2: (3, 2), 3: (3, 2), 4: (4, 1), 5: (5, 1), 13: (13, 1)}
    assert by_id(found, "keep_id", "group_size").items() >= expected.items()
    assert found.where("kept").count() == 13 == exact_dedup.drop_copies(docs).count()
    assert exact_dedup.deduplicate(docs.where("false")).count() == 0


def test_dedup_state_joins_later_arrivals(spark, out_dir):
    arrivals, state = f"{out_dir}/arrivals", f"{out_dir}/state"
    for doc_id in (3, 9):
        row = spark.createDataFrame([("d", doc_id, "f", 0)], "digest string, doc_id long, file string, row long")
        row.write.mode("append").parquet(arrivals)
        held = exact_dedup.update_state(spark, arrivals, state).collect()
    assert [(r.digest, r.keeper.doc_id, r.copies) for r in held] == [("d", 9, 2)]


def test_near_duplicates_equal_brute_force(docs):
    def words(t):
        return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    def shingles(w):
        return {tuple(w[i : i + 3]) for i in range(len(w) - 2)} or ({tuple(w)} if w else set())

    sets = {i: shingles(words(t)) for i, t in enumerate(TEXTS)}
    alike = lambda a, b: a and b and 100 * len(a & b) >= 80 * len(a | b)
    expected = {i: (len(s), min([i, *(j for j in sets if alike(s, sets[j]))])) for i, s in sets.items()}
    assert by_id(near_dedup.near_duplicates(docs, 3, 80), "n_shingles", "component_id") == expected
    assert near_dedup.near_duplicates(docs.where("false")).count() == 0
    assert near_dedup.drop_near_duplicates(docs).columns == docs.columns


def test_shingle_sets_are_made_for_few_documents_at_a_time():
    batches = [near_dedup.pd.DataFrame({"doc_id": range(n)}) for n in (600, 0, 3)]
    parts = list(near_dedup.in_parts(iter(batches)))
    assert [len(p) for p in parts] == [256, 256, 88, 3]
    assert [i for p in parts for i in p["doc_id"]] == [*range(600), *range(3)]


def test_parity_maps_never_overstate_a_difference():
    rng = np.random.default_rng(1)
    for size in (1, 40, 5000):
        a, b = (np.unique(rng.integers(0, 2 * size, size, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) for _ in "ab")
        apart = sum(int(x).bit_count() for x in (near_dedup.parity_map(a) ^ near_dedup.parity_map(b)).view(np.uint64))
        assert apart <= len(np.setxor1d(a, b))
        assert not near_dedup.parity_map(a[:0]).any()


def test_encoding_equals_the_library_and_decodes_to_the_text(docs, tokenizers_dir):
    import tiktoken

    ranks = f"{tokenizers_dir}/byte_bpe_50k.tiktoken"
    library = tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(ranks), special_tokens={})
    found = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks)
    assert found.count() == 16
    for doc_id, (ids, decoded) in by_id(found, "ids", "decoded").items():
        text = TEXTS[doc_id] or ""
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(decoded) == text.encode()
    assert byte_bpe.encode(docs.where("false"), ranks).count() == 0


def test_number_and_string_packing_round_trips():
    for most in (3, 2**24, 2**24 + 255, 2**31 - 1, 2**32):
        numbers = np.array([0, 254, 255, 256, 70_000, most])
        assert byte_bpe.unpack_numbers(byte_bpe.pack_numbers(numbers)).tolist() == numbers.tolist()
    assert byte_bpe.unpack_strings(byte_bpe.pack_strings([b"", b"a", b"x" * 999])) == [b"", b"a", b"x" * 999]


def test_packing_keeps_every_id_once_with_little_padding(docs, tokenizers_dir):
    from tokenizers import Tokenizer

    path = f"{tokenizers_dir}/word_bpe_49k.json"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    pieces = packing.pack(docs.dropDuplicates(["doc_id"]), path, window=64, open_windows=4).toPandas()
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        expected = [*tokenizer.encode(TEXTS[doc_id] or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(b"".join(own["ids"]), "<u4").tolist() == expected
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == (own["length"].cumsum() - own["length"]).tolist()
        size = own["length"].sum()
        assert size <= 64 and (size > 64 - packing.SMALLEST_CUT or size & (size - 1) == 0)
    assert packing.pack(docs.where("false"), path).count() == 0


def test_many_open_windows_are_merged_by_several_tasks(spark, tokenizers_dir):
    rows = [(i, f"some words of document {i} " * (i % 7)) for i in range(1500)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(80)
    pieces = packing.pack(docs, f"{tokenizers_dir}/word_bpe_49k.json", window=64, open_windows=4).toPandas()
    merged = pieces[pieces["sequence_id"] >= 1 << 62]
    assert len(set(merged["sequence_id"] // (1 << 32))) > 1
    assert (pieces.groupby("doc_id")["length"].sum() == 2 * pieces.groupby("doc_id")["doc_tokens"].first()).all()
    for _, sequence in pieces.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]]


def test_shards_are_even_and_gapless_with_one_dominant_text(spark, out_dir):
    rows = [(i, "the same words again" if i % 3 else f"text number {i}") for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    sharding.write_shards(docs, f"{out_dir}/shards", 4)
    found = spark.read.parquet(f"{out_dir}/shards").toPandas()
    sizes = (found["text"].str.len() + 1).groupby(found["shard"]).sum()
    assert len(found) == 6000 and sizes.max() < 1.02 * sizes.min()
    assert all(sorted(s) == list(range(len(s))) for _, s in found.groupby("shard")["slot"])


def test_languages_from_text_alone(spark):
    rows = [(i, ("the cat sat with that thing " if i % 2 else "der hund und die katze ist nicht ") * 3, "en" if i % 2 else "de") for i in range(40)]
    prototypes = language_id.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, "the thing that sat"), (2, "die katze und der hund"), (3, None), (4, "123 !?"), (5, "")], "doc_id long, text string")
    found = asked.select("doc_id", language_id.language_of(asked["text"], prototypes).alias("f")).select("doc_id", "f.*")
    assert by_id(found, "lang_pred") == {1: ("en",), 2: ("de",), 3: ("und",), 4: ("und",), 5: ("und",)}
    assert {r[0] for r in asked.select(language_id.language_of(asked["text"], {})["lang_pred"]).collect()} == {"und"}


def test_a_rare_language_is_learned_beside_a_common_one(spark):
    rows = [(i, "der hund und die katze" if i < 2 else "the cat sat with that thing", "de" if i < 2 else "en") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert set(language_id.learn_languages(docs, max_rows=40)) == {"de", "en"}


def test_every_labelled_document_counts_for_the_least_score(spark):
    # made-up texts of one length, nine of which score lower; a hash of the id that keeps 5,000 leaves these out
    ids = spark.range(8000).withColumn("odd", ~sampled(exact_dedup.F.col("id"), 5000 / 8000))
    odd = {r.id for r in ids.where("odd").orderBy("id").limit(9).collect()}
    rows = [(i, "the xqz jvk" if i in odd else "the cat sat", "en") for i in range(8000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    text, prototypes = docs["text"], language_id.learn_languages(docs)
    passes = language_id.language_of(text, prototypes)["score"] >= language_id.least_score(docs, text, prototypes)
    assert docs.where(passes).count() == 8000


@pytest.fixture(scope="module")
def labelled(spark, data_dir):
    read = lambda name: spark.read.parquet(f"{data_dir}/sf0.1/{name}.parquet")
    return read("documents").select("doc_id", "text"), read("labels")


def test_texts_in_a_language_without_labels_are_left_out(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet").where("doc_id % 3 = 0 and text rlike '[a-z]'").repartition(8)
    unlabelled = docs.withColumn("lang", exact_dedup.F.expr("nullif(lang, 'fr')"))
    kept = corpus_pipeline.language_stage(spark, unlabelled, "").selectExpr("lang is null as french", "length(text) > 400 as long")
    count = lambda df: {(r[0], r[1]): r[2] for r in df.groupBy("french", "long").count().collect()}
    left, every = count(kept), count(unlabelled.selectExpr("lang is null as french", "length(text) > 400 as long"))
    assert left[False, True] >= 0.995 * every[False, True] and left[False, False] >= 0.98 * every[False, False]
    assert left.get((True, True), 0) < 0.5 * every[True, True], (left, every)


@pytest.mark.parametrize("query, label", [(quality.predicted_quality, "quality"), (toxicity.predicted_toxicity, "toxic")])
def test_models_hold_on_documents_they_did_not_learn_from(spark, data_dir, labelled, query, label):
    found = query(spark, f"{data_dir}/sf0.1").where("held_out").join(labelled[1], "doc_id").where(f"{label} is not null")
    right = found.selectExpr(f"avg(cast(predicted = {label} as double))").first()[0]
    assert right > 0.97


def test_toxic_terms_are_found_in_disguise_and_exceptions_are_not():
    model = toxicity.ToxicityModel({" idio": 5.0, " tras": 4.0})
    weight = lambda text: toxicity.measure(text, model.automaton())[0]
    # made-up disguises: digits and Cyrillic letters for Latin ones
    assert weight("you 1D10T") == weight("you іdіоt!") == weight("an idiot") > 0
    assert weight("the trash can") == 0 < weight("trash")
    assert weight("") == 0


def test_a_rare_insult_is_learned_from_many_texts(spark):
    # made-up insults: one in most toxic texts, one in 20 of 5,000
    text = lambda i: "some plain words" if i % 2 else "you zorblat" if i < 40 else "you grimwit"
    docs = spark.createDataFrame([(i, text(i), 1 - i % 2) for i in range(10_000)], "doc_id long, text string, toxic int")
    lexicon = toxicity.learn_toxicity(docs.drop("toxic"), docs.drop("text")).lexicon
    assert any(" zorblat ".startswith(term) for term in lexicon)


def test_a_text_digest_covers_the_whole_text(docs):
    found = by_id(exact_dedup.deduplicate(docs), "digest")
    assert found[13][0] == hashlib.sha256(LONG.lower().encode()).hexdigest() != found[14][0]


def test_written_shards_keep_every_column(spark, out_dir):
    rows = [(i, None if i % 9 == 0 else f"text {i % 50}", i, "k", 7) for i in range(300)]
    docs = spark.createDataFrame([*rows, rows[1]], "doc_id long, text string, size long, key string, slot int")
    sharding.write_shards(docs, f"{out_dir}/shards", 3)
    found = spark.read.parquet(f"{out_dir}/shards")
    assert sorted(map(str, found.select("doc_id", "text", "size", "key").collect())) == sorted(map(str, docs.drop("slot").collect()))
    assert all(sorted(s) == list(range(len(s))) for _, s in found.toPandas().groupby("shard")["slot"])
    sharding.write_shards(docs.where("false"), f"{out_dir}/none", 3)


def test_the_least_language_score_reads_each_text_once(spark, monkeypatch):
    """Made-up texts; the pretended model counts what it is asked for."""
    import pandas as pd

    seen = spark.sparkContext.accumulator(0)

    @F.pandas_udf("lang_pred string, score double")
    def counted(texts: pd.Series) -> pd.DataFrame:
        seen.add(len(texts))
        return pd.DataFrame({"lang_pred": ["fr"] * len(texts), "score": [0.5] * len(texts)})

    monkeypatch.setattr(language_id, "language_of", lambda text, prototypes: counted(text))
    docs = spark.range(40).selectExpr("id as doc_id", "'fr' as lang", "concat('texte ', id) as text")
    language_id.least_score(docs, F.col("text"), {})
    assert seen.value == 40
