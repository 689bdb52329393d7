"""The bounded memory gives right answers and stays within its limit."""

from panelcast.llm.recent import Recent


class Squares(Recent):
    asked = 0

    def answer(self, key):
        self.asked += 1
        return key * key


def test_limit_and_reuse():
    squares = Squares(10)
    for k in range(100):
        assert squares[k] == k * k and squares[7] == 49
        assert len(squares) + len(squares.older) <= 10
    assert squares.asked == 100  # each key once: 7 is asked for all the time and never forgotten


def test_least_limit():
    squares = Squares(1)
    assert [squares[k] for k in (3, 3, 0, 3)] == [9, 9, 0, 9]
