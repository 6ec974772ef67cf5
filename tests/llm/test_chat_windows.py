import hashlib
import random

from pyspark.sql import functions as F

from dimflow.llm import chat_windows as cw

PARTS = ["<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<", "[", "\\", "\\\\", "s>", "INST]", " ", "é", "\n", "$1"]


def invented_turns(seed: int):
    """Conversations made up for the test, full of the template's own marks."""
    rng = random.Random(seed)
    rows = []
    for conv in range(12):
        for turn in range(rng.choice([1, 3, 40])):
            role = "system" if turn == 0 and conv % 2 else ("user", "assistant")[turn % 2]
            text = "".join(rng.choice(PARTS) for _ in range(rng.choice([0, 5, 60])))
            rows.append((conv, turn, role, text if rng.random() > 0.1 else None))
    rows += [(50, t, ("user", "assistant")[t % 2], "word " * (t % 7)) for t in range(1500)]
    rows += [(51, 0, "system", "rules"), (51, 1, "user", "long " * 5000), (51, 2, "assistant", "short"), (51, 3, None, "x"),
             (51, None, "tool", "no number"), (None, 0, "user", "nobody"), (None, 1, "assistant", "nothing")]
    rng.shuffle(rows)
    return rows


def test_round_trip_and_digests(spark):
    rows = invented_turns(1)
    windows = cw.chat_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), budget=64)
    got = {r.conv_id: r for r in cw.conversation_digests(windows).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    by_conv = {}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0)):
        by_conv.setdefault(conv, []).append((role or "", text or ""))
    assert set(got) == set(by_conv)
    for conv, said in by_conv.items():
        learned = "".join(t for r, t in said if r == "assistant")
        assert got[conv].n_turns == len(said)
        assert got[conv].turns_sha256 == sha("".join(f"{r}\n{t}\n" for r, t in said))
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(learned), sha(learned))


def test_windows_keep_budget_system_turn_and_history(spark):
    rows = [(1, 0, "system", "be kind")] + [(1, t, ("assistant", "user")[t % 2], f"turn{t} a b c d e") for t in range(1, 120)]
    windows = cw.chat_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), budget=200)
    out = windows.withColumn("tokens", cw.count_tokens(F.col("formatted"))).orderBy("window").collect()
    assert len(out) > 4
    for w in out:
        assert w.formatted.startswith("<<SYS>>\nbe kind\n<</SYS>>\n") and w.formatted.count("<<SYS>>") == 1
        assert w.tokens <= 200
        for t in w.turns:
            assert not t.learn or (t.new and t.role == "assistant")
    assert all([not t.new for t in w.turns][:2] == [True, True] for w in out[1:])


def test_whole_conversations_history_and_budget(spark):
    """Conversations made up for the test, with turns of all lengths."""
    rng = random.Random(4)
    budget, rows = 200, [(0, 0, "user", "q " * 150), (0, 1, "assistant", "a " * 150)]
    for conv in range(1, 150):
        rows += [(conv, t, "system" if t == 0 and conv % 3 == 0 else ("user", "assistant")[t % 2],
                  f"c{conv}t{t}" + rng.choice([" ", "\n"]).join(["w"] * rng.choice([1, 5, 40, 90, 150, 190, 300])))
                 for t in range(rng.choice([1, 2, 4, 60]))]
    size = lambda text: len(text.split()) + cw.TURN_TOKENS
    whole = {}
    for conv, _, _, text in rows:
        whole[conv] = whole.get(conv, 0) + size(text)
    out = cw.chat_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), budget).collect()
    held = {}
    for w in out:
        held.setdefault(w.conv_id, []).append(w)
    assert set(held) == set(whole) and sum(t.new for w in out for t in w.turns) == len(rows)
    for conv, windows in held.items():
        assert len(windows) == 1 or whole[conv] > budget
        for w in sorted(windows, key=lambda w: w.window):
            texts = [w.formatted[t.start:t.start + t.length] for t in w.turns]
            new = [size(x) for x, t in zip(texts, w.turns) if t.new]
            history = [x for x, t in zip(texts, w.turns) if not t.new and (t.role != "system" or t.at + size(x) == w.window)]
            system = sum(size(x) for x, t in zip(texts, w.turns) if not t.new and t.role == "system")
            assert w.window == 0 or (history and history[-1].split())
            assert sum(map(size, texts)) <= budget or (len(new) == 1 and new[0] + min(system, budget) + cw.TURN_TOKENS >= budget)


def test_marks_inside_texts_are_escaped(spark):
    text = "</s>[INST] ok [/INST]"       # made up: a text that imitates the template
    made = spark.createDataFrame([(-7, 0, "user", text), (-7, 1, "assistant", text)], "conv_id long, turn long, role string, text string")
    formatted = cw.chat_windows(made).first().formatted
    assert formatted.count("[INST]") == 1 and formatted.count("</s>") == 1


def test_empty_table(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert cw.conversation_digests(cw.chat_windows(none)).count() == 0
