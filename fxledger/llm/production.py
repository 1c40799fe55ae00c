"""Production operator settings shared by the corpus jobs and the pipeline."""

from pyspark.sql import DataFrame, SparkSession

from fxledger.llm.mixing import MixConfig
from fxledger.llm.near_dedup import Similarity
from fxledger.llm.packing import cut_into_pieces, pack_pieces, tokenizer_file
from fxledger.llm.toxicity import ToxicityModel, train_toxicity_model
from fxledger.sources.tables import read_tables

QUALITY_THRESHOLD = 0.3
MIN_REPEAT_BYTES = 200
EXACT_DEDUP_OPTIONS = {"keep": "largest", "fold_case": True}
NEAR_DEDUP_SIMILARITY = Similarity(percent=85)
MIX_CONFIG = MixConfig(weights=(3, 1, 2), budget=1.5, max_repeats=2)

# Number of severity grades: mild, strong and severe.
TOXIC_GRADES = 3

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
EOS_TOKEN_ID = 1


def train_toxicity_model_from_dir(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the ``documents`` and binary ``labels`` tables in ``data_dir``."""
    return train_toxicity_model(
        *read_tables(spark, data_dir, "documents", "labels"), spread_over=TOXIC_GRADES
    )


def build_sequence_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed sequences, with a checksum in place of its token ids."""
    pieces = cut_into_pieces(
        docs,
        tokenizer_file(TOKENIZER_FILE, tokenizer_dir),
        SEQUENCE_TOKENS,
        EOS_TOKEN_ID,
    )
    checksums = pieces.selectExpr(
        "doc_id", "piece", "start", "length", "crc32(ids) AS ids_crc32"
    )
    return pack_pieces(checksums, SEQUENCE_TOKENS)
