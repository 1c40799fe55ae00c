"""Pack documents into fixed-length training sequences, splitting only those that exceed the sequence length."""

from fxledger.llm.packing.best_fit import assemble_sequences, pack_pieces
from fxledger.llm.packing.pieces import cut_into_pieces, tokenizer_file

__all__ = ["assemble_sequences", "cut_into_pieces", "pack_pieces", "tokenizer_file"]
