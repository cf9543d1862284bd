"""A Spark ML stage for the message cleaner, so one ``Pipeline`` can train
and serve: tokenizer, Word2Vec, classifier.

The stage's rules and stop lists are parameters, saved with the pipeline, so
a reloaded pipeline cleans text exactly as it did when it was trained. Its
transform is the native column expression of ``functions.text``; no Python
runs per row.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Pipeline, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from sentiflow.functions.cleaner import TextRules
from sentiflow.functions.rules import Rule
from sentiflow.ml import models as M
from sentiflow.ml.scoring import with_tokens


class MessageTokenizer(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Clean messages and emit their twice stop-filtered tokens.

    Text that cleans to nothing, null included, yields the empty token.
    """

    ruleKinds = Param(Params._dummy(), "ruleKinds", "kind of each rewrite rule", TypeConverters.toListString)
    ruleKeys = Param(Params._dummy(), "ruleKeys", "key of each rewrite rule", TypeConverters.toListString)
    ruleReplacements = Param(Params._dummy(), "ruleReplacements", "replacement of each rewrite rule",
                             TypeConverters.toListString)
    messageStopWords = Param(Params._dummy(), "messageStopWords", "stop words matched with exact case",
                             TypeConverters.toListString)
    tokenStopWords = Param(Params._dummy(), "tokenStopWords", "stop words matched ignoring case",
                           TypeConverters.toListString)

    @keyword_only
    def __init__(self, *, inputCol: str = "text", outputCol: str = "tokens", ruleKinds=None, ruleKeys=None,
                 ruleReplacements=None, messageStopWords=None, tokenStopWords=None):
        super().__init__()
        self._setDefault(inputCol="text", outputCol="tokens", ruleKinds=[], ruleKeys=[], ruleReplacements=[],
                         messageStopWords=[], tokenStopWords=[])
        self._set(**self._input_kwargs)

    @classmethod
    def from_rules(cls, rules: TextRules, inputCol: str = "text", outputCol: str = "tokens") -> "MessageTokenizer":
        return cls(inputCol=inputCol, outputCol=outputCol,
                   ruleKinds=[r.kind for r in rules.rules], ruleKeys=[r.key for r in rules.rules],
                   ruleReplacements=[r.replacement for r in rules.rules],
                   messageStopWords=list(rules.message_stop_words), tokenStopWords=list(rules.token_stop_words))

    def text_rules(self) -> TextRules:
        rules = [Rule(k, key, rep) for k, key, rep in zip(self.getOrDefault(self.ruleKinds),
                                                          self.getOrDefault(self.ruleKeys),
                                                          self.getOrDefault(self.ruleReplacements))]
        return TextRules(rules, list(self.getOrDefault(self.messageStopWords)),
                         list(self.getOrDefault(self.tokenStopWords)))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_tokens(dataset, self.text_rules(), self.getInputCol(), self.getOutputCol())


def sentiment_pipeline(rules: TextRules, kind: str = "linear_svc", text_col: str = "text",
                       label_col: str = "label", word2vec_params: dict | None = None,
                       classifier_params: dict | None = None) -> Pipeline:
    """Tokenizer, Word2Vec and one classifier as a single trainable pipeline."""
    return Pipeline(stages=[
        MessageTokenizer.from_rules(rules, inputCol=text_col, outputCol="tokens"),
        M.word2vec("tokens", "features", **(word2vec_params or {})),
        M.classifier(kind, "features", label_col, **(classifier_params or {})),
    ])


__all__ = ["MessageTokenizer", "sentiment_pipeline"]
