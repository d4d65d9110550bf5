"""Shop jobs for buyers, products and stock."""

from clipyard.plans.shop.audit import audit_log_report, insert_audit_log
from clipyard.plans.shop.build import shop_build
from clipyard.plans.shop.categories import (
    categories_restrict_delete,
    categories_restrict_rekey,
    products_in_listed_order,
    products_with_category,
)
from clipyard.plans.shop.inserts import (
    products_assign_ids,
    products_statement_rollback,
    products_validated_insert,
)
from clipyard.plans.shop.orders import (
    buyers_restrict_delete,
    frequent_buyers,
    orders_checked_insert,
    orders_insert_select,
    users_with_orders,
)
from clipyard.plans.shop.stock import (
    stock_above_mean,
    stock_log_product,
    stock_true_product,
    stock_zero_last,
)
from clipyard.plans.shop.updates import products_alter_price, products_guarded_update
from clipyard.plans.shop.upsert import products_upsert

__all__ = [
    "audit_log_report",
    "buyers_restrict_delete",
    "categories_restrict_delete",
    "categories_restrict_rekey",
    "frequent_buyers",
    "insert_audit_log",
    "orders_checked_insert",
    "orders_insert_select",
    "products_alter_price",
    "products_assign_ids",
    "products_guarded_update",
    "products_in_listed_order",
    "products_statement_rollback",
    "products_upsert",
    "products_validated_insert",
    "products_with_category",
    "shop_build",
    "stock_above_mean",
    "stock_log_product",
    "stock_true_product",
    "stock_zero_last",
    "users_with_orders",
]
