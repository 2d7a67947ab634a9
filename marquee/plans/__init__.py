"""The jobs: catalog features, rating analytics, the item model, recommendations and evaluation."""
