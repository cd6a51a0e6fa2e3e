"""Spark ML models trained on warehouse data. Each function trains, scores and returns one row per entity.

Given a ``model_folder``, a function scores with the model saved there, and trains and saves one only if none exists.
"""

from lendlake.models import customers, loans

MODELS = {
    model.__name__: model
    for model in (
        loans.write_off_model,
        loans.prepayment_model,
        customers.churn_model,
        customers.customer_value_model,
        customers.rfm_clusters,
    )
}
