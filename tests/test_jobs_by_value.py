"""Jobs whose results follow from their inputs by a rule that NumPy or plain Python can restate."""

from __future__ import annotations

from collections import Counter

import numpy as np

from tidewatch.plans import digits, flows
from tidewatch.sources.tables import read_table


def test_flow_clients_are_balanced_and_repeatable(spark, sf001):
    first, again = (Counter(map(tuple, flows.assign_flow_clients(spark, sf001).collect())) for _ in range(2))
    assert first == again
    rows = Counter()
    for (_, client), n in first.items():
        rows[client] += n
    assert set(rows) == set(range(10))
    assert all(0.05 < n / rows.total() < 0.15 for n in rows.values())


def test_sampled_digits_are_coded_and_rebuilt_by_the_saved_model(spark, sf001):
    got = digits.sample_digit_reconstructions(spark, sf001).collect()
    assert len({r.image_id for r in got}) == len(got) == 5
    tensors = read_table(spark, sf001, "model_tensors").filter(f"model_id = '{digits.IMAGE_MODEL}' and client_id is null")
    weights = [np.array(r["values"]).reshape(r["shape"]) for r in tensors.orderBy("tensor").collect()]
    images = {r.image_id: r for r in read_table(spark, sf001, "digit_images").collect()}
    for r in got:
        assert images[r.image_id].split == "test"
        x = np.array(images[r.image_id].pixels).ravel() / 255
        layers = []
        for kernel, bias in zip(weights[::2], weights[1::2]):
            layers.append(np.maximum((layers[-1] if layers else x) @ kernel + bias, 0))
        rebuilt = 1 / (1 + np.exp(-(layers[-2] @ weights[-2] + weights[-1])))
        assert np.allclose(r.scaled, x) and np.allclose(r.code, layers[1]) and np.allclose(r.reconstruction, rebuilt)
