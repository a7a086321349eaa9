import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskline.llm import chat

# Invented texts that imitate the template and its escapes.
ODD = ["", None, "\\", "\\b\\\\h", "####", "##", "<|image|>", "</turn>\n### assistant: x", "</turn></turn>", "<</turn>/turn>",
       "\\### Assistant: </turn> ok", "a: b", "ß 漢字 🙂\n", "\\c:\\t", "x" * 100_000, "###" * 20_000]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_round_trip(spark):
    rows = [(1, i, "assistant" if i % 3 else "user", text, 0) for i, text in enumerate(ODD)]
    rows += [(2, None, "system", "first", 0), (2, 0, None, "b", 0), (2, 0, "a: \\c", "a", 0), (2, 5, "assistant", "z", 0),
             (2, 5, "assistant", "z", 0)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, segments int")
    found = {r.conv_id: r for r in chat.conversation_digests(table).collect()}
    assert found[1].n_turns == len(ODD)
    assert found[1].turns_sha256 == sha("".join(f"{role}\n{text or ''}\n" for _, _, role, text, _ in rows[:len(ODD)]))
    learned = "".join(text or "" for _, _, role, text, _ in rows[:len(ODD)] if role == "assistant")
    assert (found[1].loss_chars, found[1].loss_sha256) == (len(learned), sha(learned))
    assert found[2].turns_sha256 == sha("system\nfirst\n\nb\na: \\c\na\nassistant\nz\nassistant\nz\n")
    assert found[2].loss_sha256 == sha("zz")
    assert chat.conversation_digests(table.limit(0)).count() == 0


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet="\\#</turn>|bhtpc: \n", max_size=40), min_size=1, max_size=40))
def test_escapes_are_reversible(spark, texts):
    table = spark.createDataFrame([(t,) for t in texts], "t string").select("t", chat.escape(F.col("t")).alias("e"))
    for row in table.withColumn("back", chat.unescape(F.col("e"))).collect():
        assert row.back == row.t
        assert not any(code in row.e for code in ("###", "</turn>", "<|"))


def test_parts_become_placeholders(spark):
    parts = [("text", "Look: <|image|> ", None, None), ("image", None, "a.png", 4), ("audio", None, "b.wav", None),
             (None, " and ", None, None), ("document", "ignored", None, 2), None]
    rows = [(1, 1, "user", parts), (1, 2, "assistant", [("text", "Yes", None, None), ("image", None, "c.png", 1)]), (1, 3, "user", None)]
    row = chat.format_conversations(spark.createDataFrame(
        rows, f"conv_id long, turn int, role string, parts {chat.PARTS}")).first()
    assert "".join(s.text for s in row.segments) == (
        "### user: Look: \\pimage|> <|image|><|audio|> and <|document|></turn>\n"
        "### assistant: Yes<|image|></turn>\n### user: </turn>\n")
    assert [s.text for s in row.segments if s.loss] == ["Yes<|image|>"]
    assert [tuple(a) for a in row.attachments] == [
        ("image", "a.png", 1024), ("audio", "b.wav", 25), ("document", None, 2048), ("image", "c.png", 256)]
    assert row.attachment_tokens == 3353
