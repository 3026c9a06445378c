"""Architectures and training schedules of the price networks, for full-size and quick runs."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from forecourt.models.adam import Adam
from forecourt.models.network import FIRST, JOINT, SECOND, Network
from forecourt.models.stages import ModelSpec, TrainingStage, ImageConfig
from forecourt.models.trees import TreeSettings
from forecourt.operators.augmentation import FULL_POLICY, LIGHT_POLICY
from forecourt.operators.pictures import INPUT_SIZE, LARGE_SIZE
from forecourt.operators.text_vectors import VECTOR_SIZE
from forecourt.operators.training_sets import NUMBER_COLUMNS

UNITS = {FIRST: 1024, SECOND: 512, "vector": 256, "photo": 512, JOINT: 256}
DENSE_DROPOUT = {FIRST: 0.5, SECOND: 0.25, JOINT: 0.5}
JOINT_DROPOUT = {FIRST: 0.25, SECOND: 0.5, "vector": 0.5, "photo": 0.5, JOINT: 0.5}
# With heavy dropout at the end of a narrow branch, the joint layer adapts to the dropout noise.
# At inference, where that noise is absent, it shrinks all predictions towards the mean.
LIGHT_DROPOUT = {FIRST: 0.25, SECOND: 0.1, "vector": 0.1, "photo": 0.1, JOINT: 0.25}

# The initial learning rate of each stage, and the batch sizes of the multimodal stages.
TEXT_RATES = (0.01, 0.005, 0.002, 0.0002, 0.0001, 0.0000005)
MULTIMODAL_RATES = (0.01, 0.005, 0.001, 0.0005, 0.0001, 0.00005, 0.00001)
MULTIMODAL_BATCHES = (30, 20, 20, 20, 20, 20, 10)

DENSE_STAGES = (
    TrainingStage(0.01, max_epochs=500, patience=85, cut_after=25, cut_to=0.5),
)
TEXT_STAGES = tuple(
    TrainingStage(rate, 500, patience=25, cut_after=10, cut_to=0.2)
    for rate in TEXT_RATES
)
MULTIMODAL_STAGES = tuple(
    TrainingStage(
        rate, 100, patience=15, cut_after=25, cut_to=0.3, batch_size=batch_size
    )
    for rate, batch_size in zip(MULTIMODAL_RATES, MULTIMODAL_BATCHES, strict=True)
)
USUAL_VIEW = ImageConfig(INPUT_SIZE, FULL_POLICY)
LARGE_VIEW = ImageConfig(LARGE_SIZE, LIGHT_POLICY)


@dataclass(frozen=True)
class Budget:
    """Limits on model size and training length. A budget never changes the input features.

    Layer widths are divided by ``narrower``. If set, ``epochs`` caps the first stage and
    ``refit_epochs`` each later stage. ``light`` adapts the text and multimodal networks to narrow
    layers: they use :data:`LIGHT_DROPOUT` and batch-normalize their first layer. They also use a
    batch size of 512, unless images are augmented, which makes epochs expensive.
    """

    narrower: int = 1
    epochs: int | None = None
    refit_epochs: int | None = None
    light: bool = False
    trees: TreeSettings = TreeSettings()

    def design(
        self,
        network: Network,
        full_stages: Sequence[TrainingStage],
        optimizer: Adam = Adam(),
    ) -> ModelSpec:
        """Build a model spec with this budget's epoch limits applied to the given stages."""
        epoch_limits = [self.epochs, *[self.refit_epochs] * (len(full_stages) - 1)]
        stages = tuple(
            replace(stage, max_epochs=limit or stage.max_epochs)
            for stage, limit in zip(full_stages, epoch_limits, strict=True)
        )
        return ModelSpec(network, stages, optimizer)


FULL_BUDGET = Budget()
QUICK_BUDGET = Budget(
    narrower=8,
    epochs=12,
    refit_epochs=2,
    light=True,
    trees=TreeSettings(depth=5, rate=0.25, patience=2, block_trees=10),
)


@dataclass(frozen=True)
class NetworkVariant:
    """A named architecture variant: width and dropout multipliers, depth and batch normalization."""

    name: str
    width: float = 1.0
    dropout: float = 1.0
    joint_layers: int = 1
    normalized: bool = True

    def of(self, spec: ModelSpec) -> ModelSpec:
        """Apply this variant to ``spec``. Extra joint layers copy the first one's settings."""
        network = spec.network
        extra_layers = {
            f"{JOINT}_{index}": JOINT for index in range(2, self.joint_layers + 1)
        }
        layers = {name: name for name in network.units} | extra_layers
        variant_network = replace(
            network,
            units={
                name: round(network.units[base] * self.width)
                for name, base in layers.items()
            },
            dropout={
                name: network.dropout[base] * self.dropout
                for name, base in layers.items()
            },
            normalized=network.normalized if self.normalized else (),
        )
        return replace(spec, network=variant_network)


NETWORK_VARIANTS = (
    NetworkVariant("standard"),
    NetworkVariant("no_norm", normalized=False),
    NetworkVariant("half_dropout", dropout=0.5),
    NetworkVariant("narrow", width=0.5),
    NetworkVariant("deeper", joint_layers=2),
)


def build_dense_spec(num_slots: int, budget: Budget = FULL_BUDGET) -> ModelSpec:
    """Build the spec for a feed-forward network over the tabular features."""
    network = _build_network(num_slots, {}, DENSE_DROPOUT, budget)
    return budget.design(network, DENSE_STAGES, Adam(beta_1=0.992, epsilon=2e-6))


def build_text_spec(num_slots: int, budget: Budget = FULL_BUDGET) -> ModelSpec:
    """Build a spec with one joint layer over the tabular features and the description vector."""
    dropout = LIGHT_DROPOUT if budget.light else JOINT_DROPOUT
    return budget.design(
        _build_network(num_slots, {"vector": VECTOR_SIZE}, dropout, budget), TEXT_STAGES
    )


def build_multimodal_spec(
    num_slots: int,
    photo_dim: int,
    budget: Budget = FULL_BUDGET,
    image_config: ImageConfig | None = None,
    final_image_config: ImageConfig | None = None,
) -> ModelSpec:
    """Extend the text network with a third branch for the photo vector and its presence flag.

    If ``image_config`` is given, the stages train on augmented images. ``final_image_config``
    overrides it for the last stage.
    """
    vector_dims = {"vector": VECTOR_SIZE, "photo": photo_dim + 1}
    dropout, norm_layer = (
        (LIGHT_DROPOUT, FIRST) if budget.light else (JOINT_DROPOUT, JOINT)
    )
    network = _build_network(num_slots, vector_dims, dropout, budget)
    # The photo signal is weak, and is learned faster with weights initialized at full scale.
    network = replace(network, normalized=(norm_layer,), start_gain=1.0)
    overrides = (
        {"batch_size": TrainingStage().batch_size}
        if budget.light and not image_config
        else {"view": image_config}
    )
    *earlier_stages, final_stage = (
        replace(stage, **overrides) for stage in MULTIMODAL_STAGES
    )
    return budget.design(
        network,
        [
            *earlier_stages,
            replace(final_stage, view=final_image_config or image_config),
        ],
    )


def build_fine_tuning_spec(
    network: Network, rate: float, budget: Budget = FULL_BUDGET
) -> ModelSpec:
    """Build a single-stage spec for fine-tuning a trained network."""
    refit_budget = replace(budget, epochs=budget.refit_epochs)
    return refit_budget.design(network, [replace(TEXT_STAGES[1], rate=rate)])


def _build_network(
    num_slots: int,
    vector_dims: Mapping[str, int],
    dropout: Mapping[str, float],
    budget: Budget,
) -> Network:
    layers = (FIRST, SECOND, *vector_dims, JOINT)
    return Network(
        num_slots,
        widths={"numbers": len(NUMBER_COLUMNS), **vector_dims},
        units={name: UNITS[name] // budget.narrower for name in layers},
        dropout={name: dropout[name] for name in layers},
    )
