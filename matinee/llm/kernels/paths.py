"""Minimum-cost edits that make conversation roles alternate, vectorised over many runs of messages.

A run of n messages is modelled as a graph of (n + 1) x 4 nodes, keyed by the number of messages consumed and the last
speaker, with edits as arcs. A backward pass computes each node's cost-to-go, which identifies the arcs on shortest
paths. To break ties, each arc is ranked by the first 1, 2, 4, ... edit codes of the lexicographically smallest edit
script that starts with it, as in suffix sorting by prefix doubling (Manber and Myers 1993). The resulting jump
pointers reconstruct the path without a sequential traversal.
"""

from typing import NamedTuple

import numpy as np

from matinee.llm.kernels.texts import changes, spread

# The state is the last speaker. As a message role, NOBODY stands for any role that is not allowed in a conversation.
NOBODY, SYSTEM, USER, ASSISTANT = STATES = range(4)
SOUND, TRUNCATED, UNUSABLE = range(3)
# Edits are numbered in alphabetical order of their codes. END has no letter, so a shorter edit script sorts first.
END, DELETE, INSERT, KEEP, REROLE = range(5)
EDIT_CODES = np.frombuffer(b" DIKR", np.uint8)
# The only valid role for an inserted or relabelled message, indexed by the previous speaker.
NEXT_SPEAKER = np.array([USER, USER, ASSISTANT, USER])


class EditCosts(NamedTuple):
    """Cost of each edit; keeping a message is free. ``truncated`` is the penalty for retaining a truncated message."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3


def _message_costs(
    roles: np.ndarray, conditions: np.ndarray, costs: EditCosts
) -> dict[int, np.ndarray]:
    """Return the delete, keep and relabel cost matrices, indexed by (message, previous speaker)."""
    penalty = np.array([0, costs.truncated, np.inf])[conditions][:, None]
    is_valid_role = (roles[:, None] == NEXT_SPEAKER) | (roles[:, None] == SYSTEM) & (
        np.array(STATES) == NOBODY
    )
    return {
        DELETE: np.full(is_valid_role.shape, float(costs.delete)),
        KEEP: np.where(is_valid_role, penalty, np.inf),
        REROLE: np.broadcast_to(costs.rerole + penalty, is_valid_role.shape),
    }


def closing_costs(costs: EditCosts) -> np.ndarray:
    """Return the cost of the insertions needed to complete a conversation, indexed by last speaker."""
    return costs.insert * np.array([0.0, 2, 1, 0])


class MessageRuns:
    """A batch of runs of consecutive messages, with the cost of editing each message.

    ``onward`` arguments give the cost of everything after each run, indexed by its last speaker.

    A slot is a position before a message or at the end of a run. Only a conversation's final run may insert at its
    end; for any other run, that position belongs to the next run.
    """

    def __init__(
        self,
        offsets: np.ndarray,
        roles: np.ndarray,
        conditions: np.ndarray,
        costs: EditCosts,
    ):
        self.costs, self.sizes = costs, np.diff(offsets)
        self.first, self.last = (
            bounds + np.arange(len(self.sizes))
            for bounds in (offsets[:-1], offsets[1:])
        )
        self.roles = np.insert(roles, offsets[1:], NOBODY)
        self.prices = _message_costs(
            self.roles, np.insert(conditions, offsets[1:], UNUSABLE), costs
        )
        self.prices[DELETE][self.last] = np.inf

    def _speakers(self, edit: int, slots: np.ndarray) -> np.ndarray:
        """Return the last speaker after applying ``edit``, indexed by (slot, previous speaker)."""
        next_speakers = {
            DELETE: np.array(STATES),
            END: np.array(STATES),
            KEEP: self.roles[slots, None],
        }.get(edit, NEXT_SPEAKER)
        return np.broadcast_to(next_speakers, (len(slots), len(STATES)))

    def _through(
        self, edit: int, slots: np.ndarray, cost_to_go: np.ndarray
    ) -> np.ndarray:
        return (
            self.prices[edit][slots]
            + cost_to_go[slots[:, None] + 1, self._speakers(edit, slots)]
        )

    def costs_to_go(self, onward: np.ndarray) -> np.ndarray:
        """Compute the minimum remaining cost from each (slot, speaker), in one backward pass vectorised over runs."""
        cost_to_go = np.zeros((len(self.roles) + 1, len(STATES)))
        cost_to_go[self.last] = onward
        longest_first = np.argsort(-self.sizes, kind="stable")
        ends = self.last[longest_first]
        n_active = np.cumsum(np.bincount(self.sizes)[::-1])[::-1]
        for step in range(1, len(n_active)):
            slots = ends[: n_active[step]] - step
            min_cost = np.minimum.reduce(
                [self._through(edit, slots, cost_to_go) for edit in self.prices]
            )
            for _ in (USER, ASSISTANT):
                min_cost = np.minimum(
                    min_cost, self.costs.insert + min_cost[:, NEXT_SPEAKER]
                )
            cost_to_go[slots] = min_cost
        return cost_to_go

    def transfer_costs(self) -> np.ndarray:
        """Return the minimum cost of each run, indexed by (run, preceding speaker, last speaker)."""
        exit_costs = np.where(np.eye(len(STATES), dtype=bool), 0, np.inf)
        return np.stack(
            [self.costs_to_go(exit_cost)[self.first] for exit_cost in exit_costs],
            axis=2,
        )

    def optimal_arcs(
        self, onward: np.ndarray, is_final: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the tail node, edit and head node of every arc on a shortest path to the end, sorted by tail."""
        cost_to_go = self.costs_to_go(onward)
        slots = np.arange(len(self.roles))
        is_optimal = np.zeros((len(slots), len(STATES), len(EDIT_CODES)), bool)
        for edit in self.prices:
            is_optimal[..., edit] = (
                self._through(edit, slots, cost_to_go) == cost_to_go[:-1]
            )
        is_optimal[..., INSERT] = (
            self.costs.insert + cost_to_go[:-1, NEXT_SPEAKER] == cost_to_go[:-1]
        )
        is_optimal[self.last[~is_final], :, INSERT] = False
        is_optimal[self.last, :, END] = ~is_final[:, None] | (onward == 0)
        slot, speaker, edit = np.nonzero(is_optimal)
        next_speaker = np.stack(
            [self._speakers(edit_type, slots) for edit_type in range(len(EDIT_CODES))],
            axis=2,
        )[is_optimal]
        return (
            slot * len(STATES) + speaker,
            edit,
            (slot + np.isin(edit, list(self.prices))) * len(STATES) + next_speaker,
        )


class ShortestPaths:
    """Shortest paths from every node to the end of its run. Ties go to the lexicographically smallest edit script."""

    def __init__(self, runs: MessageRuns, onward: np.ndarray, is_final: np.ndarray):
        self._starts = runs.first * len(STATES)
        self._tails, self._edits, self._heads = runs.optimal_arcs(onward, is_final)
        self._first_arcs = np.flatnonzero(changes(self._tails))
        ranks, self._lengths, self._jumps = (
            self._edits,
            (self._edits != END).astype(np.int64),
            [self._heads],
        )
        while True:
            self._best = self._least_arcs(ranks)
            next_arcs = self._best[self._jumps[-1]]
            if (self._edits[next_arcs] == END).all():
                return
            ranks = np.unique(
                ranks * (ranks.max() + 1) + ranks[next_arcs], return_inverse=True
            )[1]
            self._lengths = self._lengths + self._lengths[next_arcs]
            self._jumps.append(self._jumps[-1][next_arcs])

    def _least_arcs(self, ranks: np.ndarray) -> np.ndarray:
        """Return the index of each node's lowest-ranked outgoing arc."""
        return np.minimum.reduceat(
            ranks * len(ranks) + np.arange(len(ranks)), self._first_arcs
        ) % len(ranks)

    def last_speakers(self) -> np.ndarray:
        """Return the last speaker on each shortest path, indexed by (run, preceding speaker)."""
        return self._jumps[-1][self._best[self._starts[:, None] + STATES]] % len(STATES)

    def spell(self, preceding_speakers: np.ndarray) -> tuple[np.ndarray, ...]:
        """Reconstruct each run's path, returning the path lengths and each step's edit, message index and new role."""
        arcs = self._best[self._starts + preceding_speakers]
        run_idx, step = spread(lengths := self._lengths[arcs])
        arcs = arcs[run_idx]
        for level, jump in enumerate(self._jumps):
            arcs = np.where(step >> level & 1, self._best[jump[arcs]], arcs)
        message_idx = (self._tails[arcs] - self._starts[run_idx]) // len(STATES)
        return lengths, self._edits[arcs], message_idx, self._heads[arcs] % len(STATES)


def compute_suffix_costs(transfer_costs: np.ndarray, costs: EditCosts) -> np.ndarray:
    """Return the minimum cost of the rest of a conversation after each of its runs, indexed by (run, last speaker)."""
    suffix_costs = [closing_costs(costs)]
    for transfer in transfer_costs[:0:-1]:
        suffix_costs.append((transfer + suffix_costs[-1]).min(axis=1))
    return np.array(suffix_costs[::-1])


def get_preceding_speakers(last_speakers: np.ndarray) -> np.ndarray:
    """Return the speaker that precedes each of a conversation's consecutive runs."""
    speakers = [NOBODY]
    for transitions in last_speakers[:-1]:
        speakers.append(transitions[speakers[-1]])
    return np.array(speakers, np.int32)
