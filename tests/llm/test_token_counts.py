"""Token counts against the tokenizer library."""

import os

from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from sparkglm.llm.token_counts import Counter, count_merged, count_tokens

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
LIBRARY = Tokenizer.from_file(VOCABULARY)
COUNTER = Counter(open(VOCABULARY, encoding="utf-8").read())

# Made-up strings with white space, capitals, combining marks and special strings.
ODD = [
    "Hello World's  12 café ñ <|endoftext|> x", "<|EndOfText|>", "a<|startoftext|><|endoftext|>b", "İstanbul ǅ ß Σ ΑΣ ΑΣΑ", " a　b\x85c\x1cd​e",
    "'S 'LL don't DON'T ''s 'RE're", "é É", "½ ² Ⅷ ٣ 12345", "\x00 a", "", " \n", "漢字かな交じり文 👩‍👩‍👧 🇩🇪", "a" * 3000, "!?" * 900, "ab" * 2000 + " " + "%%%***",
]


def library(text):
    return len(LIBRARY.encode(text, add_special_tokens=False).ids)


def test_odd_strings():
    assert [COUNTER(t) for t in ODD] == [library(t) for t in ODD]


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from("aàbcdeInthers'  \n.,-|<>0189ÉßñΣ"), st.characters(max_codepoint=0x2FFF, exclude_categories=["Cs", "Cn"]))))
def test_random_strings(text):
    assert COUNTER(text) == library(text)


def test_merging_takes_the_lowest_rank_first():
    ranks = {("b", "c"): 0, ("a", "b"): 1, ("a", "bc"): 2}
    assert count_merged(list("abc"), ranks) == 1
    assert count_merged(list("abab"), ranks) == 2
    assert count_merged(["a"], ranks) == 1


def test_table(spark):
    rows = [(1, "The end.", 5), (2, None, 5), (3, "", 5), (3, "Ünï", 5), (None, "a", 5)]
    got = count_tokens(spark.createDataFrame(rows, "doc_id long, text string, n_bytes int"), VOCABULARY).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(i, len((t or "").encode()), library(t or "")) for i, t, _ in rows], key=str)
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string"), VOCABULARY).count() == 0
