"""Exceptions that abort a job. Each is raised before the job overwrites any data."""


class InputMissing(FileNotFoundError):
    """A required file, snapshot or table does not exist."""


class DeliveryRefused(ValueError):
    """The input files failed validation. ``verdict`` names the first rule that failed."""

    def __init__(self, verdict: str, detail: str):
        super().__init__(f"{verdict}: {detail}")
        self.verdict = verdict


class FaultyBaskets(ValueError):
    """Some baskets cannot be parsed as lists of items, which indicates a broken exporter."""

    def __init__(self, orders: int, first_order_id: int):
        super().__init__(
            f"{orders} order(s) have a faulty basket, first OrderID {first_order_id}"
        )
        self.orders = orders
        self.first_order_id = first_order_id
