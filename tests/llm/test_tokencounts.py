import os
import random

from landfall.llm.tokencounts import count_tokens


def test_equals_the_library(spark):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rng = random.Random(2)
    parts = [" ", "  ", "\n", "\n\n", "\t", "\r\n", "the", "The", "house", "<s>", "</s>", "▁", "é", "中文", "🙂", "x" * 30, "　", "\x00", "1234", "antidisestablish"]
    texts = [None, "", " ", "  ", "\n", " \n ", "a ", " a", "\nThe", "▁ a", "a▁ ▁b"]
    texts += ["".join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(400)]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, n_tokens string").repartition(3)
    model = SentencePieceProcessor(model_file=path)
    for row in count_tokens(docs, path).collect():
        assert row.n_tokens == len(model.encode(row.text or "")), repr(row.text)
    assert count_tokens(docs.limit(0), path).count() == 0
