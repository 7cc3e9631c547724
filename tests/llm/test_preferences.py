"""Preference examples from made-up conversations."""

from souk.llm.preferences import preference_examples

HI, ASK = ("system", "Be kind."), ("user", "Why?")


def examples(spark, pairs):
    rows = [(pair, side, i, role, text, "x") for pair, sides in pairs.items() for side, turns in zip((True, False), sides)
            for i, (role, text) in enumerate(turns)]
    schema = "pair_id long, chosen boolean, turn long, role string, text string, prompt string"
    return {r.pair_id: r for r in preference_examples(spark.createDataFrame(rows + rows[:3], schema)).collect()}


def test_common_turns_are_the_prompt(spark):
    got = examples(spark, {
        1: ([HI, ASK, ("assistant", "So."), ("user", "é?"), ("assistant", "Yes")], [HI, ASK, ("assistant", "No.")]),
        2: ([ASK, ("assistant", "A")], [ASK, ("assistant", "A")]),
        3: ([ASK, ("assistant", "A"), ASK], [ASK]),
        4: ([(None, None), ("assistant", "x<|im_end|>")], [("assistant", "b")]),
        5: ([ASK], []),
    })
    row = got[1]
    assert row.n_common == 2 and row.usable
    assert row.prompt == "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user\nWhy?<|im_end|>\n"
    assert [row.chosen[s.start:s.end] for s in row.chosen_learned] == ["So.<|im_end|>", "Yes<|im_end|>"]
    assert [row.rejected[s.start:s.end] for s in row.rejected_learned] == ["No.<|im_end|>"]
    assert (got[2].n_common, got[2].chosen, got[2].rejected, got[2].usable) == (2, "", "", False)
    assert (got[3].n_common, got[3].rejected, got[3].usable) == (1, "", False)
    assert got[4].n_common == 0 and got[4].chosen == "<|im_start|>user\n<|im_end|>\n<|im_start|>assistant\nx< |im_end|><|im_end|>\n"
    assert (got[5].n_common, got[5].usable) == (0, False)


def test_empty_table(spark):
    assert examples(spark, {}) == {}
