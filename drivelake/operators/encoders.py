"""Sentence encoders that turn segment descriptions into 384-float unit vectors.

Two implementations share one interface, ``encode(df, text_col, out_col)``:

* :class:`OnnxSentenceEncoder` runs a pretrained sentence-transformer exported to ONNX
  (for example all-MiniLM-L6-v2: ``model.onnx`` plus ``tokenizer.json`` in one folder).
  It is a pandas UDF: Arrow batches of texts go to each Python worker, which loads the
  model once and reuses it. Output is mean-pooled over the attention mask and
  L2-normalised, as the sentence-transformers pipeline does; inputs longer than the
  model window are truncated by the tokenizer.
* :class:`HashingEncoder` needs no model: lowercase word tokens are hashed into 384
  buckets (feature hashing, Weinberger et al. 2009), counted and L2-normalised. It is
  lexical, so its rankings differ from a neural encoder's; use it where no model files
  are available.

:func:`default_encoder` picks the ONNX encoder when the session names a model folder in
``spark.drivelake.encoder.dir``, and the hashing encoder otherwise. Vectors of different
encoders cannot be compared, so a vector column carries the name of its encoder in its
metadata, which Parquet files keep (:func:`encoder_of`).
"""

from __future__ import annotations

import os
import re
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drivelake.schemas import VECTOR_DIM
from drivelake.session import ship_package

ENCODER_DIR_CONF = "spark.drivelake.encoder.dir"
#: Token window of all-MiniLM-L6-v2 as its sentence-transformers pipeline uses it.
MAX_TOKENS = 256
#: Texts per model call.
BATCH_SIZE = 32


#: Metadata key of a vector column that names its encoder.
ENCODER_KEY = "encoder"


def encoder_of(df: DataFrame, column: str = "vector") -> str | None:
    """Name of the encoder that gave a vector column, if it is recorded."""
    return df.schema[column].metadata.get(ENCODER_KEY)


_TOKEN = re.compile(r"[^\W_]+")


def hash_texts(texts: list[str | None], dim: int = VECTOR_DIM) -> list[list[float] | None]:
    """Feature-hashed, unit-length bag-of-words vectors (CRC-32 buckets of lowercase words)."""
    out = []
    for text in texts:
        if text is None:
            out.append(None)
            continue
        counts = np.zeros(dim, dtype=np.float64)
        for token in _TOKEN.findall(text.lower()):
            counts[zlib.crc32(token.encode("utf-8")) % dim] += 1.0
        norm = np.linalg.norm(counts)
        out.append((counts / norm if norm > 0 else counts).astype(np.float32).tolist())
    return out


class HashingEncoder:
    """Feature-hashing bag-of-words encoder, Arrow-batched on the workers."""

    name = "hashing-384"

    def __init__(self, dim: int = VECTOR_DIM):
        self.dim = dim

    def encode(self, df: DataFrame, text_col: str, out_col: str = "vector") -> DataFrame:
        ship_package(df.sparkSession)
        dim = self.dim

        @F.pandas_udf(T.ArrayType(T.FloatType()))
        def embed(texts: pd.Series) -> pd.Series:
            return pd.Series(hash_texts([None if pd.isna(t) else t for t in texts], dim))

        return df.withColumn(out_col, embed(F.col(text_col))).withMetadata(out_col, {ENCODER_KEY: self.name})


_MODELS: dict[str, tuple] = {}


def _load(model_dir: str):
    """Load (session, tokenizer) once per Python worker process."""
    if model_dir not in _MODELS:
        import onnxruntime as ort
        from tokenizers import Tokenizer
        tok = Tokenizer.from_file(os.path.join(model_dir, "tokenizer.json"))
        tok.enable_truncation(MAX_TOKENS)
        tok.enable_padding()
        sess = ort.InferenceSession(os.path.join(model_dir, "model.onnx"),
                                    providers=["CPUExecutionProvider"])
        _MODELS[model_dir] = (sess, tok)
    return _MODELS[model_dir]


def encode_texts(texts: list[str], model_dir: str) -> np.ndarray:
    """Mean-pooled, unit-length sentence vectors for ``texts`` (float32, n x dim)."""
    sess, tok = _load(model_dir)
    out = []
    names = {i.name for i in sess.get_inputs()}
    for start in range(0, len(texts), BATCH_SIZE):
        enc = tok.encode_batch(texts[start:start + BATCH_SIZE])
        ids = np.array([e.ids for e in enc], dtype=np.int64)
        mask = np.array([e.attention_mask for e in enc], dtype=np.int64)
        feed = {"input_ids": ids, "attention_mask": mask}
        if "token_type_ids" in names:
            feed["token_type_ids"] = np.zeros_like(ids)
        hidden = sess.run(None, feed)[0]
        m = mask[..., None].astype(np.float32)
        pooled = (hidden * m).sum(axis=1) / np.clip(m.sum(axis=1), 1e-9, None)
        norms = np.linalg.norm(pooled, axis=1, keepdims=True)
        out.append(pooled / np.clip(norms, 1e-12, None))
    return np.concatenate(out).astype(np.float32) if out else np.zeros((0, VECTOR_DIM), np.float32)


class OnnxSentenceEncoder:
    """Pretrained sentence-transformer (ONNX export) applied as an Arrow-batched UDF."""

    def __init__(self, model_dir: str):
        for f in ("model.onnx", "tokenizer.json"):
            if not os.path.exists(os.path.join(model_dir, f)):
                raise FileNotFoundError(f"{f} missing in encoder folder {model_dir}")
        self.model_dir = model_dir
        self.name = f"onnx:{os.path.basename(model_dir.rstrip('/'))}"

    def encode(self, df: DataFrame, text_col: str, out_col: str = "vector") -> DataFrame:
        ship_package(df.sparkSession)
        model_dir = self.model_dir

        @F.pandas_udf(T.ArrayType(T.FloatType()))
        def embed(texts: pd.Series) -> pd.Series:
            present = texts.notna().to_numpy()
            vecs = encode_texts(texts[present].tolist(), model_dir)
            res = [None] * len(texts)
            for j, i in enumerate(np.nonzero(present)[0]):
                res[i] = vecs[j].tolist()
            return pd.Series(res)

        return df.withColumn(out_col, embed(F.col(text_col))).withMetadata(out_col, {ENCODER_KEY: self.name})


def default_encoder(spark: SparkSession):
    """The ONNX encoder named by ``spark.drivelake.encoder.dir``, else the hashing one."""
    model_dir = spark.conf.get(ENCODER_DIR_CONF, None)
    if model_dir:
        return OnnxSentenceEncoder(model_dir)
    return HashingEncoder()


def embed_segment_texts(index: DataFrame, encoder) -> DataFrame:
    """One vector per distinct description text; equal texts get equal vectors."""
    texts = index.select("text_repr").where(F.col("text_repr").isNotNull()).distinct()
    return encoder.encode(texts, "text_repr", "vector")
