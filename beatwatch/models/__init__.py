"""Fitted classifiers. Each holds its own scaling and turns a ``samples`` column into a score column."""

from beatwatch.models.forest import ForestModel
from beatwatch.models.logistic import LogisticModel
from beatwatch.models.perceptron import PerceptronModel
from beatwatch.models.scaling import Scaling

Model = LogisticModel | ForestModel | PerceptronModel

__all__ = ["ForestModel", "LogisticModel", "Model", "PerceptronModel", "Scaling"]
