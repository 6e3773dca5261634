"""Gradient and schedule checks of the NumPy sequence model."""

import numpy as np
import pytest

from moistura.operators import lstm


def _setup(seed=3):
    rng = np.random.default_rng(seed)
    shape = lstm.ModelShape(features=3, units=4)
    params = lstm.init_params(shape, seed=seed, output_bias=0.3)
    params["Wd"] = rng.normal(size=4)
    x = rng.normal(size=(2, 6, 3))
    y = rng.normal(size=(2, 6))
    w = (rng.random((2, 6)) > 0.3).astype(float)
    masks = (lstm.dropout_masks(rng, (2, 6, 4), 0.2), lstm.dropout_masks(rng, (2, 6, 4), 0.2))
    return shape, params, x, y, w, masks


def test_gradient_matches_finite_differences():
    shape, params, x, y, w, masks = _setup()
    _, grads = lstm.loss_and_grads(params, x, y, w, masks)
    flat = lstm.flatten(params)
    analytic = lstm.flatten(grads)
    rng = np.random.default_rng(0)
    for i in rng.choice(len(flat), size=40, replace=False):
        eps = 1e-6
        up, down = flat.copy(), flat.copy()
        up[i] += eps
        down[i] -= eps
        lu, _ = lstm.loss_and_grads(lstm.unflatten(up, shape), x, y, w, masks)
        ld, _ = lstm.loss_and_grads(lstm.unflatten(down, shape), x, y, w, masks)
        numeric = (lu - ld) / (2 * eps)
        assert numeric == pytest.approx(analytic[i], rel=1e-4, abs=1e-6)


def test_gradients_add_over_site_batches():
    shape, params, x, y, w, _ = _setup()
    _, whole = lstm.loss_and_grads(params, x, y, w)
    _, a = lstm.loss_and_grads(params, x[:1], y[:1], w[:1])
    _, b = lstm.loss_and_grads(params, x[1:], y[1:], w[1:])
    np.testing.assert_allclose(lstm.flatten(whole), lstm.flatten(a) + lstm.flatten(b), rtol=1e-10)


def test_models_computed_together_equal_each_by_itself():
    sets = [_setup(seed) for seed in (3, 4, 5)]
    shape = sets[0][0]
    flat = np.stack([lstm.flatten(params) for _, params, *_ in sets])
    x, y, w = (np.stack([s[i] for s in sets]) for i in (2, 3, 4))
    masks = tuple(np.stack([s[5][layer] for s in sets]) for layer in (0, 1))
    losses, grads = lstm.loss_and_grads(lstm.unflatten(flat, shape), x, y, w, masks)
    predictions = lstm.predict(lstm.unflatten(flat, shape), x)
    for i, (_, params, *rest) in enumerate(sets):
        loss, alone = lstm.loss_and_grads(params, *rest)
        assert losses[i] == pytest.approx(loss)
        np.testing.assert_allclose(lstm.flatten(grads)[i], lstm.flatten(alone), rtol=1e-9, atol=1e-12)
        np.testing.assert_allclose(predictions[i], lstm.predict(params, rest[0]), rtol=1e-9)


def test_initial_model_predicts_the_output_bias():
    shape = lstm.ModelShape(features=7)
    params = lstm.init_params(shape, seed=1, output_bias=21.5)
    pred = lstm.predict(params, np.random.default_rng(1).normal(size=(3, 10, 7)))
    assert np.all(pred == 21.5)


def test_cyclic_rate_triangular_points():
    assert lstm.cyclic_rate(0) == pytest.approx(1e-6)
    assert lstm.cyclic_rate(250) == pytest.approx(0.002)
    assert lstm.cyclic_rate(500) == pytest.approx(1e-6)
    assert lstm.cyclic_rate(750, mode="triangular2") == pytest.approx(1e-6 + (0.002 - 1e-6) / 2)


def test_adam_lowers_loss_on_a_fixed_batch():
    shape, params, x, y, w, _ = _setup(5)
    flat = lstm.flatten(params)
    opt = lstm.Adam()
    first, _ = lstm.loss_and_grads(params, x, y, w)
    for _ in range(200):
        _, g = lstm.loss_and_grads(lstm.unflatten(flat, shape), x, y, w)
        flat = opt.update(flat, lstm.flatten(g) / w.sum(), 0.01)
    last, _ = lstm.loss_and_grads(lstm.unflatten(flat, shape), x, y, w)
    assert last < first
