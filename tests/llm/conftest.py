import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, with_conflicting_columns
from tiercast.llm.encoders import resolve_tokenizer_path
from tiercast.storage.tables import create_local_df


@pytest.fixture(scope="session")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def documents(folder):
    return sorted(
        pq.read_table(f"{folder}/documents.parquet").to_pylist(),
        key=lambda row: row["doc_id"],
    )


@pytest.fixture(scope="session")
def byte_bpe():
    return resolve_tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="session")
def piece_model():
    return resolve_tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="session")
def library_ids(byte_bpe):
    tokenizer = Tokenizer.from_file(byte_bpe)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def table(spark):
    return lambda rows, schema="doc_id long, text string": create_local_df(
        spark, rows, schema
    )


@pytest.fixture(scope="session")
def odd_docs(table):
    return with_conflicting_columns(table(EDGE_CASE_ROWS))
