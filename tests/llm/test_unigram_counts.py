import random

from tokenizers import Tokenizer, models

from referlens.llm.unigram_counts import SPACE, TokenCounter, Vocabulary, count_tokens

BYTES = [(f"<0x{i:02X}>", 0.0) for i in range(256)]


def test_counts_equal_the_tokenizer_with_many_ties():
    rng = random.Random(9)
    for crossing in ((), (("b" + SPACE, -2.0),)):
        for fallback in (True, False):
            pieces = {"".join(rng.choices("abc" + SPACE, k=rng.randint(2, 4))).replace(SPACE, "") or "a": -float(rng.randint(1, 4))
                      for _ in range(25)} | {SPACE: -2.0, "a": -3.0, "b": -3.0, SPACE + "a": -3.0} | dict(crossing)
            counter = TokenCounter(Vocabulary(tuple(pieces.items()), fallback))
            assert counter.by_word is not bool(crossing)
            # The tokenizer's unknown score follows its lowest score, which the byte pieces' 0 does not change.
            tokenizer = Tokenizer(models.Unigram([("<unk>", 0.0), *(BYTES if fallback else ()), *pieces.items()], 0, fallback))
            for _ in range(150):
                text = "".join(rng.choices("abc é\n", k=rng.randint(1, 25)))
                expected = tokenizer.encode(SPACE + text.replace(" ", SPACE)).ids
                assert counter.count(text) == len(expected), (text, pieces)


def test_documents(documents):
    vocabulary = Vocabulary(((SPACE, -2.0), ("a", -1.0), (SPACE + "a", -1.0)), True)
    rows = [None, "", " ", "a a", "é", "a" * 200_000, "a a"]
    assert [r.n_tokens for r in count_tokens(documents(rows), vocabulary).orderBy("doc_id").collect()] == [0, 0, 2, 2, 3, 200_000, 2]
    assert count_tokens(documents([]), vocabulary).count() == 0
    assert TokenCounter(Vocabulary((), True)).count("ab") == 5  # no pieces: bytes only, three for the space
