"""Input tables and the saved models stored in the same directory."""

from __future__ import annotations

from functools import cached_property

from reelmood.models.sequence_model import RecurrentModel
from reelmood.models.store import (
    load_exported_recurrent_model,
    load_exported_word_model,
)
from reelmood.models.word_model import WordModel
from reelmood.operators.star import DerivedStarSchema
from reelmood.sources.inputs import InputTables


class Dataset(InputTables):
    """Lazily loaded tables and models used by the built-in queries."""

    @cached_property
    def word_model(self) -> WordModel:
        return load_exported_word_model(self.spark, self.path("model_words"))

    def recurrent_model(self, max_length: int) -> RecurrentModel:
        words_path = self.path("model_words")
        network_path = self.path("model_network")
        return load_exported_recurrent_model(
            self.spark, words_path, network_path, max_length
        )

    @cached_property
    def star(self) -> DerivedStarSchema:
        """The star schema with unscored facts."""
        return DerivedStarSchema(self)

    @cached_property
    def scored_star(self) -> DerivedStarSchema:
        return DerivedStarSchema(self, self.word_model)
