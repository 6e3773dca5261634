import random
import re

from moistura.llm.quality_ledger import RULES, ablation, passes, quality_ledger, rule_bits


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_measurements_match_a_direct_count(documents):
    rnd = random.Random(2)
    texts = [None, "", "\n\n", "a", "a b", "a b c", "a b c a b c", "a a a a", "x y\x1cz", "l\nl\n \nl", "#|é🙂 <b>\t$$"]
    texts += ["".join(rnd.choice(["a", "b", "cd", "é"]) + rnd.choice([" ", "\n", "  ", "\t"]) for _ in range(rnd.randrange(60)))
              for _ in range(60)]
    got = quality_ledger(documents(list(enumerate(texts)))).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got} == {
        i: expected(t) for i, t in enumerate(texts)}


def test_policies_and_ablation_read_the_bits(documents):
    plain = " ".join(f"word{i}" for i in range(60))
    rows = [(1, plain), (2, "too short"), (3, "same old words " * 30), (4, "oh no " * 3), (5, plain.replace(" ", " # % "))]
    ledger = quality_ledger(documents(rows))
    assert {r.doc_id for r in ledger.where(passes(1)).collect()} == {1, 5}
    assert {r.doc_id for r in ledger.where(passes(2)).collect()} == {1}
    assert {r.rule: (r.failing, r.rejected_alone) for r in ablation(ledger, 1).collect()} == {
        "few_words": (2, 1), "repeated_wording": (2, 1)}
    assert rule_bits(list(RULES)) == 2 ** len(RULES) - 1
    assert quality_ledger(documents([])).count() == 0
