import os

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
# Python workers import the package too
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))

#: made-up texts: null, blank, odd white space, scripts without spaces, markers
#: and special strings inside texts
ODD_TEXTS = [
    None, "", " ", "  x ", "a\n\nb c", "\t\x0b\x0c\r\n", "日本語のテキスト①①é", "🙂🙂 ok", "a <|endoftext|> b",
    "<s> </s> <0x0A>", "aaaaaaaaaaaa bbbb", "\x1c!\x1c a", " 　 x  y\t\n z  ", "the same words " * 400, "x" * 70_000,
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts, each twice, with columns whose names the jobs use inside."""
    rows = [(i, t, None if i % 3 else "en", None if i % 4 else "web", "clash") for i, t in enumerate(ODD_TEXTS + ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, shard string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
