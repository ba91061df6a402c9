"""The corpus pipeline on a small made-up corpus, row by row."""

import random
from collections import defaultdict

from clickledger.llm import line_dedup
import corpus_pipeline

WORDS = "river stone market yellow winter garden letter silver mountain bridge window candle forest harbour kitchen paper".split()


def line(rng):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "like", "less"]) for _ in range(25)).capitalize() + "."


def test_final_rows(spark, tmp_path):
    rng = random.Random(12)
    question = "A farmer named Alice walks 12 km to the old market and Alice buys 7 large baskets of fresh red apples there"
    good = {i: "\n".join(line(rng) for _ in range(10)) for i in range(120)}
    docs = dict(good)
    docs |= {200 + i: good[i] for i in range(10)}  # exact copies
    docs |= {300 + i: good[i].replace("\n", "\nChanged words open this line here: ", 1) for i in range(10)}  # one line differs
    docs |= {400 + i: good[i].replace("\n", " ") + " More." for i in range(10)}  # the same words in one line
    docs |= {500: f"{line(rng)}\n{question}", 501: f"{line(rng)}\n{question.replace('Alice', 'Bob').replace('12', '31')}"}
    docs |= {600: None, 601: "", 602: " \n\t"}
    docs |= {700 + i: " ".join(["zzz!!!", "###", "click"] * 30) + f" {i}" for i in range(60)}  # what the labels call bad
    labels = [(i, 1) for i in good] + [(700 + i, 0) for i in range(60)]
    rows = [(i, text, "en", f"s{i % 2}", len(text or "")) for i, text in docs.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, question), (2, "Why?"), (3, "market")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    found = defaultdict(set)
    for r in corpus_pipeline.run(spark, str(tmp_path)).collect():
        found[r.doc_id].add(r.text)
    assert set(found) <= set(good) and all(found[i] == {good[i]} for i in found)
    # Only the mix may leave out good documents, and it repeats rather than drops the source of greater weight.
    assert set(found) >= {i for i in good if i % 2 == 0}


def test_documents_made_of_repeated_lines(spark):
    first, other = "a line that is long enough\nand a second one like it", "words of its own that no other text has"
    rows = [(1, first), (2, first), (3, f"{first}\nnew"), (4, f"{first}\n{other}"), (5, None), (6, " "), (7, "short"), (None, first)]
    left = line_dedup.drop_copied_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(r.doc_id, r.text) for r in left.collect()} == {(1, first), (4, other), (7, "short"), (None, first)}
