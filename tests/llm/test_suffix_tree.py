import math
import random
from collections import Counter, defaultdict

import pytest

from newslens.llm.suffix_tree import MIN_COUNT, PARENT_COUNT, ROOT_COUNT, score_documents


class PlainTree:
    """The same model over tuples of words, one next-word distribution after the other."""

    def __init__(self, texts: list[list[str]], max_context: int):
        self.max_context = max_context
        self.counts = Counter(tuple(words[i:i + n]) for words in texts for n in range(1, max_context + 2)
                              for i in range(len(words) - n + 1))
        self.tokens = sum(map(len, texts))
        self.distinct = sum(len(x) == 1 for x in self.counts)
        self.after = defaultdict(list)
        for string, n in self.counts.items():
            if len(string) > 1 and n >= MIN_COUNT:
                self.after[string[:-1]].append(string[-1])
        self.states = {}
        for context in sorted(self.after, key=len):
            self._test(context)

    def _test(self, context):
        total, words = self.counts[context], self.after[context]
        shorter = {w: self.probability(context[1:], w) for w in words}
        left = max(1 - sum(shorter.values()), 1e-9)
        rest = total - sum(self.counts[(*context, w)] for w in words)
        gain = sum(self.counts[(*context, w)] * math.log(self.counts[(*context, w)] / total / shorter[w]) for w in words)
        gain += rest * math.log(rest / total / left) if rest else 0
        spread = 2 / (9 * len(words))
        if 2 * gain > len(words) * (1 - spread + 3.09 * math.sqrt(spread)) ** 3:
            self.states[context] = (rest + PARENT_COUNT * left) / (total + PARENT_COUNT) / left

    def probability(self, context, word):
        if not context:
            return (self.counts[word,] + ROOT_COUNT) / (self.tokens + ROOT_COUNT * (self.distinct + 1))
        shorter = self.probability(context[1:], word)
        if context not in self.states:
            return shorter
        if word in self.after[context]:
            return (self.counts[(*context, word)] + PARENT_COUNT * shorter) / (self.counts[context] + PARENT_COUNT)
        return self.states[context] * shorter

    def score(self, words):
        return sum(math.log10(self.probability(tuple(words[max(i - self.max_context, 0):i]), w)) for i, w in enumerate(words))


@pytest.mark.parametrize("max_context", [1, 3])
def test_scores_equal_a_plain_suffix_tree(spark, max_context):
    draw = random.Random(4)
    # made-up texts: which word follows depends on the two before it, with some noise
    follows = {(a, b): draw.choice("abcdef") for a in "abcdefxy" for b in "abcdefxy"}
    rows = []
    for i in range(300):
        words = draw.choices("abcdef", k=2)
        while len(words) < 40:
            words.append(follows[words[-2], words[-1]] if draw.random() < 0.7 else draw.choice("abcdefxy"))
        rows.append((i, " ".join(words), i % 5 == 0))
    rows += [(300, None, False), (301, "", True), (302, "A  b\nunseen", True), (303, None, None)] + [rows[1]] * 3
    split = [((text or "").lower().split() + ["</s>"], bool(held)) for _, text, held in rows]
    tree = PlainTree([words for words, held in split if not held], max_context)
    assert any(len(context) == min(2, max_context) for context in tree.states)

    docs = spark.createDataFrame(rows, "doc_id long, text string, held boolean")
    found = sorted((r["doc_id"], r["score"]) for r in score_documents(docs.repartition(5), "held", 2e-3, max_context=max_context).collect())
    wanted = sorted((row[0], tree.score(words)) for row, (words, _) in zip(rows, split))
    assert [i for i, _ in found] == [i for i, _ in wanted]
    assert [x for _, x in found] == pytest.approx([x for _, x in wanted])


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b", True), (2, None, True)], "doc_id long, text string, held boolean")
    assert {r["doc_id"]: (r["n_tokens"], r["n_known"], r["train_tokens"]) for r in score_documents(docs, "held").collect()} == {
        1: (3, 0, 0), 2: (1, 0, 0)}
    assert score_documents(docs.limit(0), "held").count() == 0
