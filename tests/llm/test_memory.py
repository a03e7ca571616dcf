"""Corpus stages hold and store no more than they need."""

import subprocess
import sys

from starloom.llm import identifiers
from starloom.llm.storage import stored

from tests.llm.helpers import documents, sentence


def test_a_text_is_stored_once_while_identifiers_are_replaced(spark, monkeypatch):
    written = []
    monkeypatch.setattr(identifiers, "stored", lambda df, name: written.append(df.schema.simpleString()) or stored(df, name))
    docs = documents(spark, {1: f"{sentence(1, 10)} mail someone@example.org", 2: None})  # made up for the test
    cleaned = {r.doc_id: r.text for r in identifiers.without_identifiers(docs).collect()}
    assert cleaned == {1: f"{sentence(1, 10)} mail [EMAIL]", 2: None}
    assert written[0].count("text:string") == 1


def test_workers_of_the_pipeline_load_no_pandas():
    subprocess.run([sys.executable, "-c", "import sys\nfrom starloom.llm import decontamination, packing, quality, simhash\n"
                    "assert 'pandas' not in sys.modules"], check=True)
