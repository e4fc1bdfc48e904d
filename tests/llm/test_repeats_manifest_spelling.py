"""Repeated passages, manifests, spelling variants and token ids against plain Python or the
tokenizer library; all texts are made up."""

import hashlib
import itertools
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablesync.llm import main_text, manifest, repeated_passages, spelling, token_files

DOCS = "doc_id long, text string, lang string, cleaned string"


def texts(seed: int) -> list[str | None]:
    """Passages shared by some texts at changing places, with edits, repeats and odd texts."""
    random.seed(seed)
    words = [f"w{i}" for i in range(30)]
    shared = [random.choices(words, k=n) for n in (12, 13, 14, 40)]
    made = [None, "", " \t", "one two", "a " * 60, "a " * 40]
    for _ in range(40):
        text = random.choices(words, k=random.randrange(30))
        for passage in random.sample(shared, 2):
            part = passage.copy()
            if random.random() < 0.3:
                part[random.randrange(len(part))] = "changed"
            text += part + random.choices(words, k=random.randrange(4))
        made.append(random.choice([" ", "\n", " \r\n"]).join(text))
    return made + made[8:12]


def test_repeats_match_brute_force(spark):
    made = texts(3)
    docs = spark.createDataFrame([(7 * k, t, None, "x") for k, t in enumerate(made)], DOCS).repartition(5)
    rows = repeated_passages.remove_repeats(docs).select("doc_id", "cleaned.*").collect()
    seen, removed = set(), 0
    for row, text in zip(sorted(rows), made, strict=True):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i : i + 13]) for i in range(len(words) - 12)]
        gone = {i + k for i, w in enumerate(windows) if w in seen for k in range(13)}
        seen.update(windows)
        removed += len(gone)
        assert row.asDict() == {"doc_id": row.doc_id, "n_words": len(words), "n_removed": len(gone), "text": " ".join(w for i, w in enumerate(words) if i not in gone)}
    assert removed > 300


def test_no_documents(spark):
    empty = spark.createDataFrame([], DOCS)
    assert repeated_passages.remove_repeats(empty).count() == 0
    assert manifest.build(empty, "lang", "doc_id", "text").count() == 0
    assert spelling.group_variants(empty.select(F.col("text").alias("word"))).count() == 0


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def levels(nodes: list[str]) -> list[list[str]]:
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([sha("".join(found[-1][i : i + 8])) for i in range(0, len(found[-1]), 8)])
    return found


def test_manifest_matches_plain_trees(spark):
    sizes = {None: 1, "": 9, "de": 64, "en": manifest.BLOCK + 75}  # the last one fills several blocks
    rows = [(lang, k, sha(f"{lang}{k}")) for lang, n in sizes.items() for k in range(n)]
    found = manifest.build(spark.createDataFrame(rows[::-1], "lang string, id long, digest string"), "lang", "id", "digest", keep=["lang"])
    trees = {lang: levels([digest for at, _, digest in rows if at == lang]) for lang in sizes}
    root = levels([tree[-1][0] for tree in trees.values()])[-1][0]
    checked = found.withColumn("folded", manifest.fold(F.col("leaf"), F.col("path"))).collect()
    assert len(checked) == len(rows)
    for row in checked:
        assert row.leaf == trees[row.lang][0][row.id]
        assert (row.subroot, row.root, row.folded) == (trees[row.lang][-1][0], root, root)


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("block", [20, 20_000])
def test_near_words_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
    random.seed(4)
    words = {"aaaaaaa", "aaaaaaaa", "a" * 300, "a" * 299 + "é"} | {"prefix" + "".join(random.choices("abé", k=random.randrange(1, 6))) for _ in range(150)}
    words |= {"".join(random.choices("ab", k=7)) + "end" for _ in range(60)}
    counts = {w: random.choice([2, 3, 30, 400]) for w in sorted(words)}
    rows = spark.createDataFrame(list(counts.items()), "word string, n int").select(F.explode(F.array_repeat("word", F.col("n"))).alias("word"))
    found = {r.word: r for r in spelling.group_variants(rows).collect()}
    forms = {}
    for word, n in counts.items():
        close = [w for w in counts if near(word, w)]
        assert found[word].n_near == len(close)
        best = min(close, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 10 * n else None
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        assert (found[word].form, found[word].root, found[word].n) == (forms[word], root, counts[word])


def test_memory_of_a_block_is_bounded_where_many_words_are_near(monkeypatch):
    words = spelling.SortedWords(sorted("prefix" + "".join(w) for w in itertools.product("abcdefghijkl", repeat=4)))
    tracemalloc.start()
    try:
        found = words.near()
        assert tracemalloc.get_traced_memory()[1] < 250_000_000
    finally:
        tracemalloc.stop()
    assert len(found[0]) == 12**4 * 4 * 11
    monkeypatch.setattr(spelling, "WORDS_AT_ONCE", 12**4)
    assert {*zip(*map(np.ndarray.tolist, found), strict=True)} == {*zip(*map(np.ndarray.tolist, words.near()), strict=True)}


def test_token_ids_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, encoder = Tokenizer.from_file(path), token_files.WordEncoder(open(path).read())
    made = ["", "  ", " a  b ", "İstanbul ΣΟΦΟΣ. don't DON'T's it's!!! x'... ÉCOLE, école", "日本語、テスト。 １２３ ½ ª ǅ ŉ ﬁ é em\x85nel \x1c", "<|endoftext|>x </w> a</w>", "'a' rock'n'roll ''' '...", *filter(None, texts(5))]
    ids, sizes = encoder.encode(pa.array(made))
    assert [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])] == [library.encode(t, add_special_tokens=False).ids + [token_files.END_ID] for t in made]


def test_pages_with_a_broken_article_tag(spark):
    pages = spark.createDataFrame([(1, "<article class='a'</article>"), (2, None)], "page_id int, html string")
    assert main_text.extract_text(pages).count() == 2
