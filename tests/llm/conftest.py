import os

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from hearthbook.llm.queries import TOKENIZER_FILE, load_default_vocabulary


@pytest.fixture(scope="session")
def sample_texts(sample_dir):
    """Return the sample document texts keyed by doc_id."""
    return dict(
        zip(
            *pq.read_table(
                f"{sample_dir}/documents.parquet", columns=["doc_id", "text"]
            )
            .to_pydict()
            .values()
        )
    )


@pytest.fixture(scope="session")
def vocabulary():
    return load_default_vocabulary()


@pytest.fixture(scope="session")
def library_tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
