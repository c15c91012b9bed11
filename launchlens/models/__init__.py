"""Success prediction models built on Spark ML: data preparation, training, evaluation and explanation."""
