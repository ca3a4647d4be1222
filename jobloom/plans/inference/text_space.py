"""Shared embedding space for postings, profiles, resumes and search queries, with persisted posting vectors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom.functions.text import terms
from jobloom.operators.joins import lookup_join
from jobloom.operators.neighbours import nearest, search_distinct_vectors
from jobloom.operators.parsing import with_pushdown_barrier
from jobloom.operators.remembering import with_cached_columns
from jobloom.plans.catalog.columns import (
    POSTING_VECTOR_TABLE,
    search_text,
    search_text_digest,
)
from jobloom.plans.models.text_vectors import TermEncoder
from jobloom.session import materialize
from jobloom.sources.sentence_model import SentenceEncoder
from jobloom.sources.stored import StoredTable

_TEXTS_PER_CORE_AND_COMMIT = 100_000


class TextSpace:
    """Embedding space backed by the model in the ``sentence_model`` directory, or else an encoder fit on ``catalog``.

    A fitted encoder is saved under ``out_dir`` and reused, so stored vectors stay valid as the catalog changes;
    ``relearn`` refits it. Each vector is tagged with the ``encoder`` that produced it and is only used with that encoder.
    """

    def __init__(
        self,
        catalog: DataFrame,
        out_dir: str,
        sentence_model: str | None = None,
        relearn: bool = False,
    ):
        spark = catalog.sparkSession
        encoder_table = StoredTable(spark, out_dir, "text_space")
        if sentence_model:
            self._model = SentenceEncoder.load(spark, sentence_model)
        elif encoder_table.exists() and not relearn:
            self._model = TermEncoder(encoder_table.read())
        else:
            self._model = TermEncoder.learn(catalog, search_text(), encoder_table)
        self.encoder = f"{self._model.name}-{self._model.digest[:16]}"
        self._out_dir = out_dir
        self._vectors = StoredTable(spark, out_dir, POSTING_VECTOR_TABLE)

    def embed(self, df: DataFrame) -> DataFrame:
        """Replace the ``text`` column with ``encoder`` and a unit ``vector``, which is null if the text has no terms.

        Sentence model inference is slow, so its vectors are cached and only uncached texts are encoded.
        """
        model = self._model
        with_encoder = df.withColumn("encoder", F.lit(self.encoder))
        if isinstance(model, TermEncoder):
            return with_pushdown_barrier(
                with_encoder, vector=model.encode("text")
            ).drop("text")

        def encode(texts: DataFrame) -> DataFrame:
            return texts.select("key", model.encode("argument").alias("vector"))

        cache_dir = f"{self._out_dir}/model_vectors"
        embedded = with_cached_columns(
            with_encoder,
            F.col("text"),
            encode,
            model.digest,
            cache_dir,
            _TEXTS_PER_CORE_AND_COMMIT,
        )
        return embedded.drop("text")

    def posting_vectors(self, catalog: DataFrame, *columns: str) -> DataFrame:
        """Embed new and changed postings, then return ``id``, ``columns`` and the stored ``vector`` of every posting."""
        to_embed = catalog.select(
            "id", search_text_digest(), search_text().alias("text")
        )
        if self._vectors.exists():
            existing_vectors = self._vectors.read().filter(
                F.col("encoder") == self.encoder
            )
            to_embed = to_embed.join(
                existing_vectors, ["id", "text_digest"], "left_anti"
            )
        new_vectors = materialize(self.embed(to_embed))
        if not (self._vectors.exists() and new_vectors.isEmpty()):
            self._vectors.update(new_vectors, "id")
        return catalog.select("id", *columns).join(
            self._vectors.read().select("id", "encoder", "vector"), "id"
        )

    def search(
        self,
        queries: DataFrame,
        catalog: DataFrame,
        k: int,
        filter_columns: Sequence[str] = (),
    ) -> DataFrame:
        """Return the ``k`` nearest postings to each query's ``text``, in the output format of ``nearest``.

        A fitted encoder only covers catalog terms, so a query with only out-of-vocabulary terms returns no results.
        """
        postings = self.posting_vectors(catalog, *filter_columns).filter(
            F.col("vector").isNotNull()
        )
        queries = queries.select("id", "text", *filter_columns)
        if isinstance(self._model, TermEncoder):
            queries = _filter_to_catalog_terms(queries, catalog)
        query_vectors = self.embed(queries).filter(F.col("vector").isNotNull())
        return search_distinct_vectors(
            query_vectors,
            lambda df: nearest(df, postings, k, filter_columns),
            filter_columns,
        )


def _filter_to_catalog_terms(queries: DataFrame, catalog: DataFrame) -> DataFrame:
    catalog_terms = catalog.select(
        F.explode(F.array_distinct(terms(search_text()))).alias("term")
    ).distinct()
    query_terms = materialize(
        queries.select("id", F.explode(terms("text")).alias("term"))
    )
    matched_terms = lookup_join(query_terms, catalog_terms, ["term"], "left_semi")
    texts = matched_terms.groupBy("id").agg(
        F.concat_ws(" ", F.collect_list("term")).alias("text")
    )
    return queries.drop("text").join(texts, "id")
