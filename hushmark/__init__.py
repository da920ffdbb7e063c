"""Text moderation on Apache Spark: train, tune, explain, mask and monitor."""

import sys

from pyspark import cloudpickle

from hushmark.errors import ArtifactError, DataError, GateError, HushmarkError
from hushmark.functions.cleaning import (
    ANY_LETTER_OR_NUMBER,
    VIETNAMESE_ALPHABET,
    Cleaning,
)
from hushmark.functions.features import Features, Scaling
from hushmark.operators.classifiers import (
    BayesClassifier,
    Fit,
    LinearClassifier,
    TrainingSet,
)
from hushmark.operators.corpus import canonical_corpus
from hushmark.operators.holdout import evaluate_model
from hushmark.operators.lexicon import Lexicon
from hushmark.operators.model import Model, Threshold
from hushmark.operators.moderation import Moderator
from hushmark.operators.naive_bayes import NaiveBayes
from hushmark.runtime import build_session
from hushmark.sources.artifacts import (
    load_model,
    load_moderator,
    load_release,
    load_threshold,
    promote,
    roll_back,
    save_model,
    save_threshold,
)
from hushmark.sources.split_csv import read_split, read_splits, write_split_files

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "ANY_LETTER_OR_NUMBER",
    "VIETNAMESE_ALPHABET",
    "ArtifactError",
    "BayesClassifier",
    "Cleaning",
    "DataError",
    "Features",
    "Fit",
    "GateError",
    "HushmarkError",
    "Lexicon",
    "LinearClassifier",
    "Model",
    "Moderator",
    "NaiveBayes",
    "Scaling",
    "Threshold",
    "TrainingSet",
    "build_session",
    "canonical_corpus",
    "evaluate_model",
    "load_model",
    "load_moderator",
    "load_release",
    "load_threshold",
    "promote",
    "read_split",
    "read_splits",
    "roll_back",
    "save_model",
    "save_threshold",
    "write_split_files",
]
