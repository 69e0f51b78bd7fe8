"""Reports on sales, products, stores and customers.

Each report takes DataFrames and returns a DataFrame. The `sales` argument can be a lazy `Star` view or
a warehouse's `transactions` or `fact_sales` table, provided it has the required columns.
Revenue is the total amount including tax, net of refunds. Sums and means ignore nulls.
"""
