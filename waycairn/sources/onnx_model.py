"""A pretrained ONNX sentence encoder for semantic search over places."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class OnnxEncoder:
    """An encoder for ``embed``. Requires ``onnxruntime`` and ``tokenizers`` on the executors.

    ``folder`` must contain ``model.onnx`` and ``tokenizer.json`` on every executor, for example via
    ``spark-submit --archives``. The model's first output holds the token embeddings, which are summed,
    giving the same direction as mean pooling. Text longer than ``window_tokens`` is split into windows
    rather than truncated.
    """

    folder: str
    window_tokens: int = 512

    def __call__(self) -> Callable[[Sequence[str]], np.ndarray]:
        """Load the model, and return a function that encodes a batch of texts."""
        import onnxruntime
        from tokenizers import Encoding, Tokenizer

        tokenizer = Tokenizer.from_file(f"{self.folder}/tokenizer.json")
        tokenizer.no_padding()
        tokenizer.no_truncation()
        max_content_tokens = self.window_tokens - tokenizer.num_special_tokens_to_add(
            False
        )
        options = onnxruntime.SessionOptions()
        # Spark already runs one task per core.
        options.intra_op_num_threads = 1
        model = onnxruntime.InferenceSession(f"{self.folder}/model.onnx", options)
        input_names = [model_input.name for model_input in model.get_inputs()]

        def sum_token_embeddings(window: Encoding) -> np.ndarray:
            inputs = dict(
                input_ids=window.ids,
                attention_mask=window.attention_mask,
                token_type_ids=window.type_ids,
            )
            token_embeddings = model.run(
                None, {name: np.array([inputs[name]], np.int64) for name in input_names}
            )[0][0]
            return token_embeddings.sum(axis=0)

        def encode_text(text: str) -> np.ndarray:
            encoding = tokenizer.encode(text, add_special_tokens=False)
            encoding.truncate(max_content_tokens)
            return sum(
                sum_token_embeddings(tokenizer.post_process(window))
                for window in (encoding, *encoding.overflowing)
            )

        return lambda texts: np.stack([encode_text(text) for text in texts])
