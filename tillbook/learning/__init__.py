"""Models trained on sales data: customer clustering, churn, spend, regional revenue and recommendations."""
