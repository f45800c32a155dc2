"""Chat formatting as an exact round trip. All turns are made up for the tests."""

from pyspark.sql import functions as F

from loadcurve.llm import chats

SCHEMA = f"conv_id long, turn long, role string, parts array<{chats.PART_TYPE}>, id int, turns int"


def part(kind=None, text=None, ref=None, width=None, height=None, seconds=None, pages=None):
    return kind, text, ref, width, height, seconds, pages


def formatted(spark, rows):
    made = chats.format_chats(spark.createDataFrame([(*row, 1, 2) for row in rows], SCHEMA))
    read = made.select("id", "attachments", chats.whole_text().alias("whole"), chats.learned_text().alias("learned"))
    return {r.id: r for r in read.select("*", chats.read_turns("whole").alias("turns")).collect()}


def test_every_text_comes_back(spark):
    texts = ["", "plain", "</turn>", "<turn>", r"<\/turn>", r"<\\/turn> <\text>", "<", "a\n</turn>\n", "\\", r"\1 $1", "<image>", "é</file>" * 50, "x" * 1_000_000]
    rows = [(1, i, role, [part("text", text)]) for i, text in enumerate(texts) for role in ("user", "assistant")]
    got = formatted(spark, rows + [(2, 0, "</turn>\n<text>", None), (2, None, None, [part()]), (None, 1, "user", [part(text="x")])])
    assert [tuple(turn) for turn in got[1].turns] == [(role, text) for text in texts for role in ("assistant", "user")]
    assert got[1].learned == "".join(texts)
    assert got[1].whole.count("</turn>") == 2 * len(texts)
    assert [tuple(turn) for turn in got[2].turns] == [("", ""), ("</turn>\n<text>", "")]
    assert got[None].whole == "<turn>user<text>x</turn>\n"


def test_attachments_stand_in_order(spark):
    parts = [part("image", ref="a.png", width=100, height=56), part("text", "see <"), part("text", "/turn> and"), part("audio", ref="b.wav", seconds=1.5),
             part("document", ref="c.pdf", pages=3), part("video", ref="d"), part("image")]
    got = formatted(spark, [(1, 0, "assistant", parts)])[1]
    assert got.whole == "<turn>assistant<text><image>see <\\/turn> and<audio><document><file><image></turn>\n"
    assert [tuple(x) for x in got.attachments] == [("image", "a.png", 8), ("audio", "b.wav", 38), ("document", "c.pdf", 3 * chats.PAGE_TOKENS), ("file", "d", 0), ("image", None, 0)]


def test_plain_text_and_no_rows(spark):
    turns = spark.createDataFrame([(1, 0, "user", "hi"), (1, 0, "user", "hi"), (1, 1, "assistant", None)], "conv_id long, turn long, role string, text string")
    turns = turns.withColumn("parts", chats.text_parts(F.col("text")))
    assert chats.format_chats(turns).select(chats.whole_text()).first()[0] == "<turn>user<text>hi</turn>\n" * 2 + "<turn>assistant<text></turn>\n"
    assert chats.format_chats(turns.where("false")).count() == 0
